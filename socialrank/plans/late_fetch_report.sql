-- per UTC day: messages, late messages (over 10 minutes behind the running maximum) and the largest gap
WITH f AS (SELECT DISTINCT ON (fetch_seq) fetch_seq, crawl_ts FROM fetch_log),
m AS (SELECT *, max(crawl_ts) OVER (ORDER BY fetch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM f),
g AS (SELECT CAST(crawl_ts AT TIME ZONE 'UTC' AS DATE) AS day, epoch_us(pm) - epoch_us(crawl_ts) AS gap FROM m)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE gap > 600000000) AS late,
       max(gap // 1000000) FILTER (WHERE gap > 600000000) AS max_delay_s
FROM g GROUP BY day
