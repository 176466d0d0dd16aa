SELECT * FROM (${parse_rates}) WHERE batch_seq IN (${newest_payloads})
