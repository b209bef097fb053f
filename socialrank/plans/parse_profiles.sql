-- validity, display name and raw profile object of each distinct profile reply
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_replies) WHERE endpoint = 'users.get'),
v AS (SELECT r.*, COALESCE((r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND json_array_length(r.jb, '$.response') > 0 AND json_type(r.jb, '$.response[0]') = 'OBJECT'
          AND COALESCE(json_type(r.jb, '$.response[0].first_name'), '') = 'VARCHAR'
          AND COALESCE(json_type(r.jb, '$.response[0].last_name'), '') = 'VARCHAR'), false) AS valid FROM r)
SELECT reply_id, user_id, valid,
       CASE WHEN valid THEN json_extract_string(jb, '$.response[0].first_name') || ' '
                            || json_extract_string(jb, '$.response[0].last_name') END AS name,
       CASE WHEN valid THEN CAST(json_extract(jb, '$.response[0]') AS VARCHAR) END AS json
FROM v
