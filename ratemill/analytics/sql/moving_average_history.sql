SELECT feed_id, currency_code, rate_date, rate_per_unit,
       (${rounded_quotient(total, observations, 0.0001)})::DECIMAL(18, 4) AS ma_7d, observations
FROM (
    SELECT *, sum(rate_per_unit) OVER week AS total, count(*) OVER week AS observations
    FROM fact_rates
    WINDOW week AS (PARTITION BY feed_id, currency_code ORDER BY rate_date ROWS 6 PRECEDING)
)
