-- pending without runs, healthy when every recent source's newest run succeeded, else degraded.
WITH recent AS (
  SELECT * FROM etl_runs ORDER BY started_at DESC, run_id DESC LIMIT 3
), newest AS (
  SELECT source_name, arg_max(lower(status), (started_at, run_id)) AS status
  FROM recent GROUP BY source_name
)
SELECT CASE WHEN (SELECT count(*) FROM etl_runs) = 0 THEN 'pending'
            WHEN (SELECT count(*) FROM newest WHERE status IS DISTINCT FROM 'success') = 0 THEN 'healthy'
            ELSE 'degraded' END AS status,
       (SELECT count(*) FROM newest) AS sources,
       (SELECT count(*) FROM etl_runs) AS total_runs
