WITH rates AS (
    FROM (${parse_rates})
    SEMI JOIN (${last_attempts}) USING (batch_seq)
    SEMI JOIN (${pending_dates}) USING (feed_id, requested_date)
)
FROM (${export_after_load(rates, requested_date)})
