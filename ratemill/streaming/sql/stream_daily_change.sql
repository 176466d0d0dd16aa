WITH rates AS (${loadable_rates}),
facts AS (${last_facts(rates, load_seq)})
SELECT feed_id, currency_code, rate_date, rate_per_unit, prev_rate_per_unit, pct_change
FROM (${with_change(facts)})
