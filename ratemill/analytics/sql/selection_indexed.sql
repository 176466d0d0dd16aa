SELECT selection_id, currency_code, rate_date,
       rate_per_unit / nullif(arg_min(rate_per_unit, rate_date) OVER series, 0) * 100
           AS indexed_value
FROM (${covered_rows})
WINDOW series AS (PARTITION BY selection_id, currency_code)
