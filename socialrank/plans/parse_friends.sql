-- validity and friend ids of each distinct friend-list reply
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_replies) WHERE endpoint = 'friends.get'),
v AS (SELECT r.*, COALESCE((r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.jb) = 'OBJECT'
          AND NOT json_exists(r.jb, '$.error') AND json_type(r.jb, '$.response') = 'ARRAY'
          AND len(list_filter(json_type(r.jb, '$.response[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
          AND TRY_CAST(json_extract(r.jb, '$.response') AS BIGINT[]) IS NOT NULL), false) AS valid FROM r)
SELECT reply_id, user_id, valid, CASE WHEN valid THEN CAST(json_extract(jb, '$.response') AS BIGINT[]) END AS friends
FROM v
