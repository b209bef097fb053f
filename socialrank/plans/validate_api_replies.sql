-- validity of every distinct reply by its endpoint's rules
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_replies))
SELECT reply_id, user_id, endpoint,
       COALESCE(CASE WHEN endpoint = 'friends.get' THEN (r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND len(list_filter(json_type(r.jb, '$.response[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
          AND TRY_CAST(json_extract(r.jb, '$.response') AS BIGINT[]) IS NOT NULL)
                     WHEN endpoint = 'users.get' THEN (r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND json_array_length(r.jb, '$.response') > 0 AND json_type(r.jb, '$.response[0]') = 'OBJECT'
          AND COALESCE(json_type(r.jb, '$.response[0].first_name'), '') = 'VARCHAR'
          AND COALESCE(json_type(r.jb, '$.response[0].last_name'), '') = 'VARCHAR')
                     ELSE false END, false) AS valid
FROM r
