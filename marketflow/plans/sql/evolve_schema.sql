-- The checkpoint table after the two mark columns are dropped and added back.
SELECT patch_id, source_name, version, last_ingested_id, last_ingested_timestamp,
       CAST(NULL AS TIMESTAMPTZ) AS last_successful_timestamp, CAST(NULL AS BIGINT) AS last_run_id,
       checkpoint_data, updated_at
FROM etl_checkpoints
