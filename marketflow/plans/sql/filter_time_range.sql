-- Quotes from 2025-03-10 to 2025-03-20 UTC, both bounds inclusive.
SELECT quote_id, timestamp FROM market_data
WHERE timestamp >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-03-20 00:00:00+00'
