WITH ok AS (
  SELECT DISTINCT fetch_seq, crawl_ts, profile.id AS id,
    list_distinct(coalesce(profile.friends, [])) AS friends
  FROM fetch_log WHERE status = 'ok' AND profile.id IS NOT NULL
), pairs AS (
  SELECT *, lag(friends) OVER (PARTITION BY id ORDER BY crawl_ts NULLS FIRST, fetch_seq) AS earlier FROM ok
)
SELECT fetch_seq, crawl_ts, id, friend_id, 'added' AS change
FROM (SELECT *, unnest(list_filter(friends, lambda x: NOT list_contains(earlier, x))) AS friend_id FROM pairs WHERE earlier IS NOT NULL)
UNION ALL
SELECT fetch_seq, crawl_ts, id, friend_id, 'removed'
FROM (SELECT *, unnest(list_filter(earlier, lambda x: NOT list_contains(friends, x))) AS friend_id FROM pairs WHERE earlier IS NOT NULL)
