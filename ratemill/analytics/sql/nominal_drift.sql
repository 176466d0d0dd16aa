SELECT feed_id, currency_code, nominal, count(*) AS fact_rows,
       count(*) FILTER (drifts) AS drift_rows,
       min(rate_date) FILTER (drifts) AS first_date, max(rate_date) FILTER (drifts) AS last_date
FROM (
    SELECT *, nominal <= 0
        OR ${rounded_quotient(rate, nominal, 0.000001)} <> rate_per_unit AS drifts
    FROM fact_rates JOIN dim_currency USING (feed_id, currency_code)
)
GROUP BY ALL
HAVING drift_rows > 0
