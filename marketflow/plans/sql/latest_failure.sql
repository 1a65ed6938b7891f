-- The newest failed run and its message.
SELECT run_id, source_name, status, error_message FROM etl_runs
WHERE upper(trim(status)) = 'FAILED'
ORDER BY started_at DESC, run_id DESC LIMIT 1
