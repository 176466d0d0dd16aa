${serving_rows(fact_rates, dim_currency)}
