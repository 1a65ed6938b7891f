-- Stored measures as doubles; zero cap, volume and change shown as null.
SELECT quote_id, CAST(price_usd AS DOUBLE) AS price_usd,
       CAST(nullif(market_cap_usd, 0) AS DOUBLE) AS market_cap_usd,
       CAST(nullif(volume_24h_usd, 0) AS DOUBLE) AS volume_24h_usd,
       CAST(nullif(price_change_24h, 0) AS DOUBLE) AS price_change_24h
FROM market_data
