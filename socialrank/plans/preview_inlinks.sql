-- the 100 smallest user ids with comma-joined in-neighbours
WITH e AS (SELECT DISTINCT src, dst FROM (
    SELECT "user".id AS src, unnest(list_transform(entities.user_mentions, lambda m: m.id)) AS dst FROM posts)
  WHERE dst IS NOT NULL AND src <> dst),
u AS (SELECT src AS user_id FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS user_id, list_sort(list(DISTINCT src)) AS l FROM e GROUP BY dst)
SELECT u.user_id, COALESCE(array_to_string(list_transform(i.l, lambda x: CAST(x AS VARCHAR)), ','), '') AS mentioned_by
FROM u LEFT JOIN i USING (user_id) ORDER BY u.user_id LIMIT 100
