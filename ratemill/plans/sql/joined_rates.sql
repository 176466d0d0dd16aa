SELECT d.*, rate, rate_per_unit, diff, rate_date FROM $1 JOIN $2 d USING (feed_id, currency_code)
