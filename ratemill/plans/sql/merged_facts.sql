SELECT feed_id, currency_code, rate_date, rate, rate_per_unit, diff
FROM $1 ANTI JOIN $2 USING (feed_id, currency_code, rate_date)
UNION ALL
(${last_facts($2, $3)})
