-- distinct fetches per hour and status with their share of the hour
WITH d AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log),
c AS (SELECT make_timestamp(epoch_us(crawl_ts) // 3600000000 * 3600000000) AS window_start, status, count(*) AS n
      FROM d GROUP BY ALL)
SELECT window_start, status, n, n / sum(n) OVER (PARTITION BY window_start) AS share FROM c
