WITH facts AS (${merged_facts(fact_rates, $1, $2)}),
currencies AS (${merged_currencies($1, $2)})
${serving_rows(facts, currencies)}
