-- Quotes with their coin's symbol and name; orphans drop out.
SELECT m.quote_id, m.coin_id, c.symbol, c.name, m.source, m.timestamp
FROM market_data m JOIN coins c ON m.coin_id = c.coin_id
