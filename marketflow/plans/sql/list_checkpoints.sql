-- Every source's mark and last successful run id.
SELECT source_name,
       arg_max(last_successful_timestamp, version) FILTER (WHERE last_successful_timestamp IS NOT NULL) AS last_successful_timestamp,
       arg_max(last_run_id, version) FILTER (WHERE last_run_id IS NOT NULL) AS last_run_id
FROM etl_checkpoints GROUP BY source_name ORDER BY source_name
