-- sorted targets and out-degree per source
WITH s AS (SELECT string_split(line, ' ') AS f FROM edge_lines),
e AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM s
      WHERE len(f) >= 2
        AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT src, list_sort(list(dst)) AS targets, count(*) AS out_degree FROM e GROUP BY src
