-- nearest-rank latency percentiles per endpoint and UTC day
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM api_replies),
g AS (SELECT endpoint, CAST(replied_ts AT TIME ZONE 'UTC' AS DATE) AS day, latency_ms FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY endpoint, day ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY endpoint, day) AS n FROM g)
SELECT endpoint, day, max(n) AS replies,
       min(latency_ms) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(latency_ms) FILTER (WHERE rn >= (n * 95 + 99) // 100) AS p95,
       min(latency_ms) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99,
       max(latency_ms) AS max_ms, count(*) FILTER (WHERE latency_ms > 1000) AS over_deadline
FROM k GROUP BY endpoint, day
