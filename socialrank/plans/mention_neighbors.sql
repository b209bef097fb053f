-- sorted distinct in- and out-neighbours of every user in the mention graph
WITH e AS (SELECT DISTINCT src, dst FROM (
    SELECT "user".id AS src, unnest(list_transform(entities.user_mentions, lambda m: m.id)) AS dst FROM posts)
  WHERE dst IS NOT NULL AND src <> dst),
u AS (SELECT src AS user_id FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS user_id, list_sort(list(DISTINCT src)) AS l FROM e GROUP BY dst),
o AS (SELECT src AS user_id, list_sort(list(DISTINCT dst)) AS l FROM e GROUP BY src)
SELECT u.user_id, COALESCE(i.l, []::BIGINT[]) AS mentioned_by, COALESCE(o.l, []::BIGINT[]) AS mentions
FROM u LEFT JOIN i USING (user_id) LEFT JOIN o USING (user_id)
