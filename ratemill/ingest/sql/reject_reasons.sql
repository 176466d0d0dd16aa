SELECT batch_seq, pos, feed_id, requested_date, reject_reason
FROM (${parsed_records})
WHERE reject_reason IS NOT NULL
