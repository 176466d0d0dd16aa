WITH rates AS (${accepted_rates}),
facts AS (${merged_facts(fact_rates, rates, load_seq)}),
currencies AS (${merged_currencies(rates, load_seq)})
${joined_rates(facts, currencies)}
