-- With no condition given every run is kept.
SELECT run_id, source_name, status, completed_at, error_message FROM etl_runs
