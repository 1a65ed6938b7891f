-- Among the three newest runs, the newest of each source.
WITH recent AS (
  SELECT * FROM etl_runs ORDER BY started_at DESC, run_id DESC LIMIT 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY started_at DESC, run_id DESC) AS rn
  FROM recent
)
SELECT source_name AS source, run_id, lower(status) AS status, started_at, completed_at,
       records_ingested, records_normalized
FROM ranked WHERE rn = 1
