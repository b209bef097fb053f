-- every friend link of the distinct ok fetches
WITH f AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log WHERE status = 'ok'),
l AS (SELECT fetch_seq, profile.id AS src, unnest(profile.friends) AS dst FROM f)
SELECT fetch_seq, src, dst, 'sn://id' || CAST(dst AS VARCHAR) AS uri FROM l
