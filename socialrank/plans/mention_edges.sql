-- distinct author -> mentioned edges without self-mentions
WITH e AS (SELECT DISTINCT src, dst FROM (
    SELECT "user".id AS src, unnest(list_transform(entities.user_mentions, lambda m: m.id)) AS dst FROM posts)
  WHERE dst IS NOT NULL AND src <> dst)
SELECT src, dst FROM e
