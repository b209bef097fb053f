-- friend links whose URI is not in the visited set
WITH f AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log WHERE status = 'ok'),
l AS (SELECT fetch_seq, profile.id AS src, unnest(profile.friends) AS dst FROM f),
u AS (SELECT fetch_seq, src, dst, 'sn://id' || CAST(dst AS VARCHAR) AS uri FROM l)
SELECT * FROM u WHERE NOT EXISTS (SELECT 1 FROM visited_uris v WHERE v.uri = u.uri)
