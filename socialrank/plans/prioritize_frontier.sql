-- the most-linked unvisited URI per sliding window
WITH d AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log),
l AS (SELECT crawl_ts, unnest(profile.friends) AS dst FROM d WHERE status = 'ok'),
u AS (SELECT crawl_ts, 'sn://id' || CAST(dst AS VARCHAR) AS uri FROM l),
seen AS (SELECT uri FROM visited_uris UNION SELECT uri FROM d WHERE status IN ('ok', 'error')),
k AS (SELECT epoch_us(crawl_ts) AS t, uri FROM u WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.uri = u.uri)),
w AS (SELECT (t // 900000000 - o) * 900000000 AS ws, uri FROM k, range(0, 4) AS r(o)),
c AS (SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end, uri, count(*) AS n
      FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, uri) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, uri, n FROM r WHERE rank <= 1
