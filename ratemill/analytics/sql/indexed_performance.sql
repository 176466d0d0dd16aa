SELECT feed_id, currency_code, name_en, rate_date, rate_per_unit,
       (${rounded_quotient(rate_per_unit, base, 0.0001)} * 100)::DECIMAL(28, 2) AS indexed_value
FROM (
    SELECT *, arg_min(rate_per_unit, rate_date) OVER (PARTITION BY feed_id, currency_code) AS base
    FROM fact_rates
    JOIN dim_currency USING (feed_id, currency_code)
    JOIN (${latest_dates}) USING (feed_id)
    WHERE currency_code IN ${headline_currencies} AND rate_date >= latest_date - INTERVAL 1 YEAR
)
