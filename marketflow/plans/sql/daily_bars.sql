WITH counted AS (
  SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM market_data
  QUALIFY row_number() OVER (PARTITION BY coin_id, timestamp, source ORDER BY created_at, quote_id) = 1
)
SELECT q.coin_id, q.source, q.day, c.symbol, c.name, arg_min(q.price_usd, q.timestamp) AS open, max(q.price_usd) AS high,
  min(q.price_usd) AS low, arg_max(q.price_usd, q.timestamp) AS close, arg_max_null(q.volume_24h_usd, q.timestamp) AS volume_24h_usd, count(*) AS quotes
FROM counted q JOIN coins c USING (coin_id) GROUP BY q.coin_id, q.source, q.day, c.symbol, c.name
