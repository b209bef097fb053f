-- per one-minute window and count value, the first 10 URIs
WITH c AS (SELECT make_timestamp(epoch_us(crawl_ts) // 60000000 * 60000000) AS window_start, uri, count(*) AS n
           FROM fetch_log GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, n ORDER BY uri) AS rk FROM c)
SELECT window_start, n, uri FROM r WHERE rk <= 10
