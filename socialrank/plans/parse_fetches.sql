-- friend links to URIs neither in the visited set nor fetched ok/error
WITH d AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log),
l AS (SELECT fetch_seq, profile.id AS src, unnest(profile.friends) AS dst FROM d WHERE status = 'ok'),
u AS (SELECT fetch_seq, src, dst, 'sn://id' || CAST(dst AS VARCHAR) AS uri FROM l),
seen AS (SELECT uri FROM visited_uris UNION SELECT uri FROM d WHERE status IN ('ok', 'error'))
SELECT * FROM u WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.uri = u.uri)
