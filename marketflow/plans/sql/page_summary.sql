-- Paging figures of page 1 at 50 rows.
WITH t AS (SELECT count(*) AS n FROM market_data m JOIN coins c ON m.coin_id = c.coin_id)
SELECT CAST(1 AS INTEGER) AS page, CAST(50 AS INTEGER) AS page_size, n AS total_count,
       CAST(ceil(n / 50.0) AS BIGINT) AS total_pages, 1 < ceil(n / 50.0) AS has_next, false AS has_previous
FROM t
