-- the 10 most-fetched URIs per one-minute window, ties by URI
WITH c AS (SELECT make_timestamp(epoch_us(crawl_ts) // 60000000 * 60000000) AS window_start, uri, count(*) AS n
           FROM fetch_log GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, uri) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, uri, n FROM r WHERE rank <= 10
