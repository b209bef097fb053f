-- Unicode word terms per distinct post with their counts
WITH p AS (SELECT DISTINCT ON (id) id, text FROM posts)
SELECT id AS doc_id, term, count(*) AS tf FROM (
    SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS term FROM p) GROUP BY ALL
