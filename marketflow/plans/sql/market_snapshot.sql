WITH t AS (SELECT max(timestamp) AS as_of FROM market_data), known AS (
  SELECT m.*, t.as_of FROM market_data m, t WHERE m.timestamp <= t.as_of AND m.created_at <= t.as_of
  QUALIFY row_number() OVER (PARTITION BY coin_id, timestamp, source ORDER BY created_at, quote_id) = 1
), newest AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY coin_id, source ORDER BY timestamp DESC) = 1
), before AS (
  SELECT coin_id, source, arg_max(price_usd, timestamp) AS price_before FROM known WHERE timestamp <= as_of - INTERVAL 24 HOURS GROUP BY coin_id, source
)
SELECT n.coin_id, n.source, c.symbol, c.name, n.timestamp, n.price_usd, n.market_cap_usd, n.volume_24h_usd, b.price_before,
  CASE WHEN b.price_before > 0 THEN CAST(n.price_usd - b.price_before AS DOUBLE) * 100 / CAST(b.price_before AS DOUBLE) END AS change_pct
FROM newest n JOIN coins c USING (coin_id) LEFT JOIN before b ON b.coin_id = n.coin_id AND b.source = n.source
