SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id ORDER BY abs(pct_change) DESC, currency_code
       )::INT AS place,
       currency_code, name_en, rate_date, rate_per_unit, pct_change,
       ${direction_color(pct_change)} AS color
FROM (${latest_covered_rows})
WHERE pct_change IS NOT NULL
QUALIFY place <= 5
