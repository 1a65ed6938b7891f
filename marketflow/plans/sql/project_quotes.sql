-- Joined quotes shaped for reading.
SELECT m.quote_id AS id, m.coin_id, c.symbol, c.name, CAST(m.price_usd AS DOUBLE) AS price_usd,
       CAST(nullif(m.market_cap_usd, 0) AS DOUBLE) AS market_cap_usd,
       CAST(nullif(m.volume_24h_usd, 0) AS DOUBLE) AS volume_24h_usd,
       CAST(nullif(m.price_change_24h, 0) AS DOUBLE) AS price_change_24h,
       CASE WHEN epoch_us(m.timestamp) % 1000000 = 0 THEN strftime(timezone('UTC', m.timestamp), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', m.timestamp), '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp, m.source, CASE WHEN epoch_us(m.created_at) % 1000000 = 0 THEN strftime(timezone('UTC', m.created_at), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', m.created_at), '%Y-%m-%dT%H:%M:%S.%f') END AS created_at
FROM market_data m JOIN coins c ON m.coin_id = c.coin_id
