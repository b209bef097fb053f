-- fetches per URI per one-minute window
WITH c AS (SELECT make_timestamp(epoch_us(crawl_ts) // 60000000 * 60000000) AS window_start, uri, count(*) AS n
           FROM fetch_log GROUP BY ALL)
SELECT window_start, uri, n FROM c
