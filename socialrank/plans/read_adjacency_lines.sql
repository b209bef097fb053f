-- adjacency rows: first token the vertex, the rest its targets; lines with a bad token skipped
WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM adjacency_lines)
SELECT CAST(toks[1] AS BIGINT) AS src,
       list_transform(toks[2:], lambda x: CAST(x AS BIGINT)) AS targets
FROM t
WHERE len(toks) > 0
  AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
