-- The ten newest runs with their rank.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank,
       run_id AS id, source_name AS source, lower(status) AS status,
       CASE WHEN started_at IS NULL THEN NULL WHEN epoch_us(started_at) % 1000000 = 0 THEN strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S.%f') END AS started_at, CASE WHEN completed_at IS NULL THEN NULL WHEN epoch_us(completed_at) % 1000000 = 0 THEN strftime(timezone('UTC', completed_at), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', completed_at), '%Y-%m-%dT%H:%M:%S.%f') END AS completed_at,
       records_ingested, records_normalized, error_message
FROM etl_runs
ORDER BY started_at DESC, run_id DESC LIMIT 10
