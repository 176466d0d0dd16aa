SELECT feed_id, requested_date, max(batch_seq) AS batch_seq FROM payloads GROUP BY ALL
