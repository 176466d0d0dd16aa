WITH rates AS (${latest_snapshot})
FROM (${export_after_load(rates, batch_seq)})
