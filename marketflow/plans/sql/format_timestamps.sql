-- Run times as zone-less ISO text in UTC, microseconds only when not zero.
SELECT run_id, CASE WHEN started_at IS NULL THEN NULL WHEN epoch_us(started_at) % 1000000 = 0 THEN strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S.%f') END AS started_at, CASE WHEN completed_at IS NULL THEN NULL WHEN epoch_us(completed_at) % 1000000 = 0 THEN strftime(timezone('UTC', completed_at), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', completed_at), '%Y-%m-%dT%H:%M:%S.%f') END AS completed_at FROM etl_runs
