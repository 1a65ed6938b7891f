-- Counts, the last run and the ten newest run ids in one row.
WITH ordered AS (
  SELECT run_id, status, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn FROM etl_runs
)
SELECT (SELECT count(*) FROM etl_runs) AS total_runs,
       (SELECT count(*) FROM etl_runs WHERE upper(trim(status)) = 'SUCCESS') AS successful_runs,
       (SELECT count(*) FROM etl_runs WHERE upper(trim(status)) = 'FAILED') AS failed_runs,
       (SELECT run_id FROM ordered WHERE rn = 1) AS last_run_id,
       (SELECT lower(status) FROM ordered WHERE rn = 1) AS last_status,
       (SELECT list(run_id ORDER BY rn) FROM ordered WHERE rn <= 10) AS recent_ids
