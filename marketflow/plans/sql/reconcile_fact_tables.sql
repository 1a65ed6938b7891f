-- Fact keys in exactly one of the two fact tables.
WITH md AS (SELECT coin_id, timestamp, source, count(*) AS n FROM market_data GROUP BY ALL),
     pr AS (SELECT coin_id, timestamp, source, count(*) AS n FROM prices GROUP BY ALL)
SELECT md.coin_id, md.timestamp, md.source, 'market_data' AS present_in, md.n AS rows
FROM md ANTI JOIN pr USING (coin_id, timestamp, source)
UNION ALL
SELECT pr.coin_id, pr.timestamp, pr.source, 'prices' AS present_in, pr.n AS rows
FROM pr ANTI JOIN md USING (coin_id, timestamp, source)
