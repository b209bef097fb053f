-- frontier messages per 5-second window aligned to the epoch
SELECT make_timestamp(epoch_us(enqueued_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(enqueued_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       count(*) AS n
FROM frontier_log GROUP BY ALL
