-- per UTC day: frontier messages, those fetched from then on, and percentiles of the wait in whole seconds
WITH m AS (SELECT uri, enqueued_ts FROM frontier_log),
f AS (SELECT DISTINCT uri, crawl_ts FROM fetch_log),
a AS (SELECT m.*, f.crawl_ts FROM m ASOF LEFT JOIN f ON m.uri = f.uri AND m.enqueued_ts <= f.crawl_ts),
w AS (SELECT CAST(enqueued_ts AT TIME ZONE 'UTC' AS DATE) AS day, (epoch_us(crawl_ts) - epoch_us(enqueued_ts)) // 1000000 AS wait FROM a)
SELECT day, count(*) AS messages, count(wait) AS answered, quantile_disc(wait, 0.5) AS p50_s,
       quantile_disc(wait, 0.95) AS p95_s, max(wait) AS max_s
FROM w GROUP BY day
