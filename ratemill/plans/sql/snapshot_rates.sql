FROM (${parse_rates})
WHERE batch_seq IN (
    SELECT batch_seq
    FROM payloads SEMI JOIN (${last_attempts}) USING (batch_seq)
    WHERE requested_date > (SELECT max(requested_date) FROM payloads) - 30
      AND fetch_error IS NULL AND ${array_length(body)} IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY feed_id) = 30
)
