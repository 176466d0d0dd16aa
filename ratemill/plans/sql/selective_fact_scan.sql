SELECT 'one_date' AS lookup, feed_id, currency_code, rate_date, rate, rate_per_unit, diff
FROM fact_rates
WHERE rate_date = DATE '2024-02-15'
UNION ALL
SELECT 'currency_range', feed_id, currency_code, rate_date, rate, rate_per_unit, diff
FROM fact_rates
WHERE currency_code = 'USD' AND rate_date BETWEEN DATE '2023-11-15' AND DATE '2024-02-15'
