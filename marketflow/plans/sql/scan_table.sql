-- The stored quote table as it is.
SELECT * FROM market_data
