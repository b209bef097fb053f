-- per URI: distinct fetches, ok fetches, first and last crawl time
WITH f AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log)
SELECT uri, count(*) AS fetches, count(*) FILTER (WHERE status = 'ok') AS ok_fetches,
       min(crawl_ts) AS first_crawl_ts, max(crawl_ts) AS last_crawl_ts
FROM f GROUP BY uri
