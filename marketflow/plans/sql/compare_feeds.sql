WITH counted AS (
  SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM market_data
  QUALIFY row_number() OVER (PARTITION BY coin_id, timestamp, source ORDER BY created_at, quote_id) = 1
), bars AS (
  SELECT c.symbol, q.source, q.day, arg_max(q.price_usd, q.timestamp) AS close
  FROM counted q JOIN coins c USING (coin_id) GROUP BY c.coin_id, c.symbol, q.source, q.day
), ranked AS (
  SELECT symbol, day, count(DISTINCT source) AS feeds, first(close ORDER BY close, source) AS lowest, first(source ORDER BY close, source) AS lowest_source,
    first(close ORDER BY close DESC, source) AS highest, first(source ORDER BY close DESC, source) AS highest_source
  FROM bars GROUP BY symbol, day HAVING count(DISTINCT source) > 1
)
SELECT symbol, day, feeds, lowest, lowest_source, highest, highest_source,
  CASE WHEN lowest > 0 THEN CAST(highest - lowest AS DOUBLE) / CAST(lowest AS DOUBLE) END AS spread
FROM ranked
