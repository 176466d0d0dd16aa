WITH ends AS (
    SELECT selection_id, currency_code, name_en,
           min(rate_date) AS first_date, max(rate_date) AS last_date,
           arg_min(rate_per_unit, rate_date)::DECIMAL(24, 6) AS opening,
           100 * (arg_max(rate_per_unit, rate_date) - opening) AS gain
    FROM (${covered_rows})
    GROUP BY selection_id, currency_code, name_en
)
SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id
           ORDER BY ${rounded_quotient(gain, opening, 0.00000001)} DESC NULLS LAST, currency_code
       )::INT AS place,
       currency_code, name_en, first_date, last_date, gain / nullif(opening, 0) AS period_pct_change
FROM ends
