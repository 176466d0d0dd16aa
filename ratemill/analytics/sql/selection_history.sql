SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id ORDER BY rate_date DESC, currency_code
       )::INT AS place,
       currency_code, rate_date, rate_per_unit, pct_change
FROM (${covered_rows})
