SELECT feed_id, rate_date, currency_code, rate_per_unit, pct_change
FROM (${with_change(fact_rates)})
