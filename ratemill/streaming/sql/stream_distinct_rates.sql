SELECT DISTINCT feed_id, currency_code, rate_date, rate, rate_per_unit, diff FROM (${parse_rates})
