WITH rates AS (${parse_rates}),
facts AS (${last_facts(rates, batch_seq)}),
currencies AS (${last_currencies(rates, batch_seq)})
${serving_rows(facts, currencies)}
