-- CSV file versions modified strictly after the csv mark.
WITH m AS (
  SELECT arg_max(last_successful_timestamp, version) AS mark FROM etl_checkpoints
  WHERE source_name = 'csv' AND last_successful_timestamp IS NOT NULL
)
SELECT file_id, path, modified_at FROM csv_drops, m
WHERE m.mark IS NULL OR modified_at > m.mark
