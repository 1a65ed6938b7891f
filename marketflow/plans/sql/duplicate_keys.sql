-- Fact keys stored more than once.
SELECT coin_id, timestamp, source, count(*) AS copies, list(quote_id ORDER BY quote_id) AS quote_ids
FROM market_data GROUP BY coin_id, timestamp, source HAVING count(*) > 1
