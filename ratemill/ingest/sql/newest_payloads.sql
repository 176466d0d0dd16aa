SELECT batch_seq FROM payloads
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY requested_date DESC, batch_seq DESC) = 1
