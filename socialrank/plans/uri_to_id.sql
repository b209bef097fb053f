-- user id of each frontier URI: drop 7 characters, remove '/', strict base-10 parse
SELECT entry_seq, uri,
       CASE WHEN regexp_full_match(replace(substr(uri, 8), '/', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(substr(uri, 8), '/', '') AS BIGINT) END AS id
FROM frontier_log
