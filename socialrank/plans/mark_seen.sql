-- visited set updated with the latest ok/error crawl time per exact URI
SELECT uri, max(crawl_ts) AS crawl_ts FROM (
    SELECT uri, crawl_ts FROM visited_uris
    UNION ALL
    SELECT uri, crawl_ts FROM fetch_log WHERE status IN ('ok', 'error')
) GROUP BY uri
