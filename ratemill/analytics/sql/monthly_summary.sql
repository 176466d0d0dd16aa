WITH months AS (
    SELECT feed_id, currency_code, date_trunc('month', rate_date)::DATE AS rate_month,
           count(*) AS observations,
           arg_min(rate_per_unit, rate_date) AS open_rate,
           max(rate_per_unit) AS high_rate,
           min(rate_per_unit) AS low_rate,
           arg_max(rate_per_unit, rate_date) AS close_rate,
           sum(rate_per_unit) AS total
    FROM fact_rates
    GROUP BY ALL
)
SELECT * EXCLUDE (total, previous),
       (${rounded_quotient(total, observations, 0.000001)})::DECIMAL(18, 6) AS avg_rate,
       ${percent_change(close_rate, previous)} AS month_pct_change
FROM (
    SELECT *, lag(close_rate) OVER (
        PARTITION BY feed_id, currency_code ORDER BY rate_month
    ) AS previous
    FROM months
)
