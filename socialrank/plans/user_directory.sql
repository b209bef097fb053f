-- every author or mentioned user with the screen name of its last named sighting
WITH p AS (SELECT DISTINCT ON (id) * FROM posts),
s AS (
    SELECT "user".id AS user_id, "user".screen_name AS name, id AS post, 0 AS pos FROM p
    UNION ALL
    SELECT m.x.id, m.x.screen_name, post, m.i FROM (
        SELECT id AS post, "user".id AS author,
               unnest(list_transform(entities.user_mentions, lambda x, i: {'x': x, 'i': i})) AS m
        FROM p) WHERE m.x.id <> author
),
r AS (SELECT user_id, name, row_number() OVER (
        PARTITION BY user_id ORDER BY (name IS NOT NULL) DESC, post DESC, pos DESC) AS rn
      FROM s WHERE user_id IS NOT NULL)
SELECT user_id, name AS screen_name FROM r WHERE rn = 1
