SELECT feed_id, requested_date,
       replace(url_template, '{date}', requested_date::VARCHAR) AS url,
       body,
       CASE WHEN batch_seq IS NULL THEN 'no response' ELSE fetch_error END AS fetch_error
FROM (${pending_dates})
JOIN feeds USING (feed_id)
LEFT JOIN (${last_attempts}) USING (feed_id, requested_date)
LEFT JOIN (SELECT batch_seq, body, fetch_error FROM payloads) USING (batch_seq)
