-- document frequency and unsmoothed base-2 idf per term
WITH p AS (SELECT DISTINCT ON (id) id, text FROM posts),
tf AS (SELECT id AS doc_id, term, count(*) AS tf FROM (
         SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM p) GROUP BY ALL),
idf AS (SELECT term, count(*) AS df, log2((SELECT count(*) FROM p) / count(*)) AS idf FROM tf GROUP BY term)
SELECT term, df, idf FROM idf
