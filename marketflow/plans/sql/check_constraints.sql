-- Every row breaking a declared constraint, with its reason.
WITH coin_dups AS (SELECT symbol, source FROM coins GROUP BY ALL HAVING count(*) > 1),
     md_dups AS (SELECT coin_id, timestamp, source FROM market_data GROUP BY ALL HAVING count(*) > 1),
     pr_dups AS (SELECT coin_id, timestamp, source FROM prices GROUP BY ALL HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT 'coins' AS table_name, CAST(coin_id AS VARCHAR) AS row_id, 'required_null' AS reason FROM coins
   WHERE symbol IS NULL OR name IS NULL OR source IS NULL
  UNION ALL SELECT 'coins', coin_id, 'too_long' FROM coins
   WHERE length(symbol) > 20 OR length(name) > 200 OR length(source) > 50
  UNION ALL SELECT 'coins', coin_id, 'duplicate_key' FROM coins SEMI JOIN coin_dups USING (symbol, source)
  UNION ALL SELECT 'market_data', CAST(quote_id AS VARCHAR), 'required_null' FROM market_data
   WHERE coin_id IS NULL OR price_usd IS NULL OR timestamp IS NULL OR source IS NULL
  UNION ALL SELECT 'market_data', CAST(quote_id AS VARCHAR), 'too_long' FROM market_data WHERE length(source) > 50
  UNION ALL SELECT 'market_data', CAST(quote_id AS VARCHAR), 'orphan' FROM market_data
   WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM coins WHERE coin_id IS NOT NULL)
  UNION ALL SELECT 'market_data', CAST(quote_id AS VARCHAR), 'duplicate_key' FROM market_data
   SEMI JOIN md_dups USING (coin_id, timestamp, source)
  UNION ALL SELECT 'prices', CAST(price_id AS VARCHAR), 'required_null' FROM prices
   WHERE coin_id IS NULL OR price_usd IS NULL OR timestamp IS NULL OR source IS NULL
  UNION ALL SELECT 'prices', CAST(price_id AS VARCHAR), 'too_long' FROM prices WHERE length(source) > 50
  UNION ALL SELECT 'prices', CAST(price_id AS VARCHAR), 'orphan' FROM prices
   WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM coins WHERE coin_id IS NOT NULL)
  UNION ALL SELECT 'prices', CAST(price_id AS VARCHAR), 'duplicate_key' FROM prices
   SEMI JOIN pr_dups USING (coin_id, timestamp, source)
  UNION ALL SELECT 'etl_checkpoints', CAST(patch_id AS VARCHAR), 'required_null' FROM etl_checkpoints
   WHERE source_name IS NULL
  UNION ALL SELECT 'etl_checkpoints', CAST(patch_id AS VARCHAR), 'too_long' FROM etl_checkpoints
   WHERE length(source_name) > 50
  UNION ALL SELECT 'etl_checkpoints', CAST(patch_id AS VARCHAR), 'orphan' FROM etl_checkpoints
   WHERE last_run_id IS NOT NULL AND last_run_id NOT IN (SELECT run_id FROM etl_runs WHERE run_id IS NOT NULL)
)
