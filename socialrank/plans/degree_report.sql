-- out- and in-degree of every vertex at either end of an edge
WITH s AS (SELECT string_split(line, ' ') AS f FROM edge_lines),
e AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM s
      WHERE len(f) >= 2
        AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
    SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e
) GROUP BY id
