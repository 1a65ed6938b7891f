WITH q AS (
  SELECT *, date_trunc('week', timestamp AT TIME ZONE 'UTC') AS week FROM market_data
), middle AS (
  SELECT coin_id, source, week, price_usd AS typical FROM q WHERE price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY coin_id, source, week ORDER BY price_usd, quote_id) = (count(*) OVER (PARTITION BY coin_id, source, week) + 1) // 2
)
SELECT q.quote_id, q.coin_id, q.source, q.timestamp, q.price_usd, m.typical, CAST(q.price_usd AS DOUBLE) / CAST(m.typical AS DOUBLE) AS ratio
FROM q LEFT JOIN middle m ON m.coin_id = q.coin_id AND m.source = q.source AND m.week = q.week
WHERE q.price_usd <= 0 OR q.price_usd >= m.typical * 10 OR q.price_usd * 10 <= m.typical
