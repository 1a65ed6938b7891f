-- Joined quotes before paging.
SELECT count(*) AS total_count FROM market_data m JOIN coins c ON m.coin_id = c.coin_id
