WITH rates AS (${parse_rates})
FROM (${export_after_load(rates, batch_seq)})
