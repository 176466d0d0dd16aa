WITH rates AS (${accepted_rates}),
facts AS (${last_facts(rates, load_seq)}),
currencies AS (${last_currencies(rates, load_seq)})
SELECT 'stored' AS warehouse, * FROM (${rates_with_change})
UNION ALL
SELECT 'staged', * FROM (${serving_rows(facts, currencies)})
