-- frontier messages in entry_seq order, cut into batches of 30
SELECT entry_seq, uri, (row_number() OVER (ORDER BY entry_seq) - 1) // 30 AS batch_id FROM frontier_log
