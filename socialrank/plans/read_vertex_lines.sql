-- distinct vertex ids: the first single-space field when it is an integer
WITH s AS (SELECT string_split(line, ' ')[1] AS f FROM vertex_lines)
SELECT DISTINCT CAST(f AS BIGINT) AS id FROM s
WHERE regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL
