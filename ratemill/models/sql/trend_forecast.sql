SELECT feed_id, currency_code, observations, exp(slope) AS daily_factor,
       latest_date + 7 AS forecast_date, exp(intercept + 7 * slope) AS forecast_rate
FROM (
    SELECT feed_id, currency_code, latest_date, count(*) AS observations,
           regr_slope(ln(rate_per_unit), rate_date - latest_date) AS slope,
           regr_intercept(ln(rate_per_unit), rate_date - latest_date) AS intercept
    FROM fact_rates JOIN (${latest_dates}) USING (feed_id)
    WHERE rate_per_unit > 0 AND latest_date - rate_date <= 90
    GROUP BY ALL
)
WHERE observations >= 5
