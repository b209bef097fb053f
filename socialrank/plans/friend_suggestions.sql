WITH latest AS (
  SELECT profile.id AS id, profile.name AS name, profile.friends AS friends
  FROM fetch_log WHERE status = 'ok' AND profile.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profile.id ORDER BY crawl_ts DESC NULLS LAST, fetch_seq DESC) = 1
), listed AS (
  SELECT DISTINCT id, friend FROM (SELECT id, unnest(friends) AS friend FROM latest) WHERE friend IS NOT NULL AND friend != id
), shared AS (
  SELECT a.id, b.friend AS suggested_id, count(*) AS shared
  FROM listed a JOIN listed b ON a.friend = b.id
  WHERE a.id != b.friend AND NOT EXISTS (SELECT 1 FROM listed c WHERE c.id = a.id AND c.friend = b.friend)
  GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY shared DESC, suggested_id) AS position FROM shared
)
SELECT p.id, p.position, p.suggested_id, l.name AS suggested_name, p.shared
FROM placed p LEFT JOIN latest l ON l.id = p.suggested_id WHERE p.position <= 10
