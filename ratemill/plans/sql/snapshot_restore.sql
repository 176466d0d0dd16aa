WITH rates AS (${snapshot_rates}),
facts AS (${last_facts(rates, requested_date)}),
currencies AS (${last_currencies(rates, requested_date)})
${joined_rates(facts, currencies)}
