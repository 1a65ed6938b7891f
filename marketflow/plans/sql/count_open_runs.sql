-- Runs still marked running and never completed.
SELECT count(*) AS open_runs FROM etl_runs
WHERE upper(trim(status)) = 'RUNNING' AND completed_at IS NULL
