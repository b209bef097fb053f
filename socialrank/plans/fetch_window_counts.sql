-- fetch messages per 30-second window aligned to the epoch
SELECT make_timestamp(epoch_us(crawl_ts) // 30000000 * 30000000) AS window_start,
       make_timestamp(epoch_us(crawl_ts) // 30000000 * 30000000 + 30000000) AS window_end,
       count(*) AS n
FROM fetch_log GROUP BY ALL
