-- cosine score of every query and post sharing a weighted term
WITH p AS (SELECT DISTINCT ON (id) id, text FROM posts),
tf AS (SELECT id AS doc_id, term, count(*) AS tf FROM (
         SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM p) GROUP BY ALL),
idf AS (SELECT term, count(*) AS df, log2((SELECT count(*) FROM p) / count(*)) AS idf FROM tf GROUP BY term),
raw AS (SELECT doc_id, term, (1 + log2(tf)) * idf AS w FROM tf JOIN idf USING (term) WHERE (1 + log2(tf)) * idf <> 0),
vec AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw),
qtf AS (SELECT query_id, term, count(*) AS tf FROM (
          SELECT query_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM search_queries)
        GROUP BY ALL),
qraw AS (SELECT query_id, term, (1 + log2(tf)) * idf AS w FROM qtf JOIN idf USING (term) WHERE idf <> 0),
qvec AS (SELECT query_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS weight FROM qraw),
scores AS (SELECT query_id, doc_id, sum(q.weight * v.weight) AS score FROM qvec q JOIN vec v USING (term)
           GROUP BY ALL HAVING sum(q.weight * v.weight) > 0)
SELECT query_id, doc_id, score FROM scores
