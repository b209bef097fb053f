-- one fetch outcome per frontier message from the used replies, without a deadline
WITH used AS (
    SELECT r.user_id, r.endpoint, r.latency_ms, r.replied_ts,
           COALESCE(CASE WHEN r.endpoint = 'friends.get' THEN (r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND len(list_filter(json_type(r.jb, '$.response[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
          AND TRY_CAST(json_extract(r.jb, '$.response') AS BIGINT[]) IS NOT NULL) ELSE (r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND json_array_length(r.jb, '$.response') > 0 AND json_type(r.jb, '$.response[0]') = 'OBJECT'
          AND COALESCE(json_type(r.jb, '$.response[0].first_name'), '') = 'VARCHAR'
          AND COALESCE(json_type(r.jb, '$.response[0].last_name'), '') = 'VARCHAR') END, false) AS valid,
           CASE WHEN r.endpoint = 'users.get' THEN json_extract_string(r.jb, '$.response[0].first_name') || ' ' || json_extract_string(r.jb, '$.response[0].last_name') END AS name,
           CASE WHEN r.endpoint = 'friends.get' AND (r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND len(list_filter(json_type(r.jb, '$.response[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
          AND TRY_CAST(json_extract(r.jb, '$.response') AS BIGINT[]) IS NOT NULL) THEN CAST(json_extract(r.jb, '$.response') AS BIGINT[]) END AS friends
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, endpoint ORDER BY replied_ts DESC, reply_id DESC) AS rn
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_replies)) r
    WHERE rn = 1 AND endpoint IN ('friends.get', 'users.get')),
p AS (SELECT * FROM used WHERE endpoint = 'users.get'),
f AS (SELECT * FROM used WHERE endpoint = 'friends.get'),
fr AS (SELECT entry_seq, uri, CASE WHEN regexp_full_match(replace(substr(uri, 8), '/', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(substr(uri, 8), '/', '') AS BIGINT) END AS id FROM frontier_log),
o AS (SELECT fr.*, (fr.id IS NOT NULL AND COALESCE(p.valid, false) AND COALESCE(f.valid, false)) AS ok,
             p.name AS pname, f.friends AS ffriends
      FROM fr LEFT JOIN p ON p.user_id = fr.id LEFT JOIN f ON f.user_id = fr.id)
SELECT entry_seq, uri, id, CASE WHEN ok THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN ok THEN pname END AS name, CASE WHEN ok THEN ffriends END AS friends
FROM o
