-- frontier URIs never fetched
SELECT uri, count(*) AS enqueued, min(enqueued_ts) AS first_enqueued_ts FROM frontier_log f
WHERE NOT EXISTS (SELECT 1 FROM fetch_log x WHERE x.uri = f.uri)
GROUP BY uri
