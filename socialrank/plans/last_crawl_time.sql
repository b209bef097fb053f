-- last crawl time of each frontier message's exact URI in microseconds, 0 when unknown
SELECT f.entry_seq, f.uri, COALESCE(epoch_us(v.crawl_ts), 0) AS crawl_epoch
FROM frontier_log f LEFT JOIN visited_uris v ON f.uri = v.uri
