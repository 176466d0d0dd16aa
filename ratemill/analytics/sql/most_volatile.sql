WITH statistics AS (
    SELECT feed_id, currency_code, name_en, count(*) AS observations, sum(pct_change) AS total,
           round(stddev_samp(pct_change)::DECIMAL(38, 12), 4)::DOUBLE AS volatility_30d
    FROM (${rates_with_change}) JOIN (${latest_dates}) USING (feed_id)
    WHERE latest_date - rate_date <= 30 AND pct_change IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id,
       row_number() OVER (
           PARTITION BY feed_id ORDER BY volatility_30d DESC NULLS FIRST, currency_code
       )::INT AS place,
       currency_code, name_en, volatility_30d,
       (${rounded_quotient(total, observations, 0.0001)})::DECIMAL(28, 4) AS avg_daily_pct,
       observations
FROM statistics
WHERE observations >= $1
QUALIFY place <= 10
