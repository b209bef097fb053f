-- printable profile line of every distinct ok fetch
WITH f AS (SELECT DISTINCT ON (fetch_seq) * FROM fetch_log WHERE status = 'ok')
SELECT fetch_seq,
       profile.name || ' sn://id' || CAST(profile.id AS VARCHAR) || ' ['
       || array_to_string(list_transform(profile.friends, lambda x: CAST(x AS VARCHAR)), ',') || '] '
       || profile.json AS line
FROM f
