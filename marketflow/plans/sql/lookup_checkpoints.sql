-- Each source's state: every field from the newest change row that set it.
SELECT source_name, max(version) AS version,
       arg_max(last_ingested_id, version) FILTER (WHERE last_ingested_id IS NOT NULL) AS last_ingested_id,
       arg_max(last_ingested_timestamp, version) FILTER (WHERE last_ingested_timestamp IS NOT NULL) AS last_ingested_timestamp,
       arg_max(last_successful_timestamp, version) FILTER (WHERE last_successful_timestamp IS NOT NULL) AS last_successful_timestamp,
       arg_max(last_run_id, version) FILTER (WHERE last_run_id IS NOT NULL) AS last_run_id,
       arg_max(checkpoint_data, version) FILTER (WHERE checkpoint_data IS NOT NULL) AS checkpoint_data,
       arg_max(updated_at, version) AS updated_at
FROM etl_checkpoints GROUP BY source_name
