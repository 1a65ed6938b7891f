WITH done AS (
  SELECT *, upper(status) = 'SUCCESS' AS ok FROM etl_runs WHERE upper(status) IN ('SUCCESS', 'FAILED')
), placed AS (
  SELECT *, coalesce(sum(CAST(ok AS INT)) OVER w, 0) AS series,
    max(CASE WHEN ok THEN started_at END) OVER (PARTITION BY source_name ORDER BY started_at, run_id) AS last_success,
    min(CASE WHEN ok THEN started_at END) OVER (PARTITION BY source_name ORDER BY started_at, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
  FROM done WINDOW w AS (PARTITION BY source_name ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING)
)
SELECT source_name AS source, first(run_id ORDER BY started_at, run_id) AS first_run_id, min(started_at) AS started_at, count(*) AS failed_runs,
  first(error_message ORDER BY started_at, run_id) AS first_error, min(last_success) AS last_success_at, min(next_success) AS ended_at
FROM placed WHERE NOT ok GROUP BY source_name, series
