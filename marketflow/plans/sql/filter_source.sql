-- Quotes of the source given as 'CoinGecko', lower-cased.
SELECT quote_id, source FROM market_data WHERE source = 'coingecko'
