SELECT feed_id, currency_code, rate_date,
       count(pct_change) OVER recent AS observations,
       CASE WHEN min(pct_change) OVER recent = max(pct_change) OVER recent THEN 0
            ELSE stddev_samp(pct_change) OVER recent END AS volatility_30d
FROM (${daily_change})
WINDOW recent AS (
    PARTITION BY feed_id, currency_code ORDER BY rate_date RANGE INTERVAL 30 DAYS PRECEDING
)
QUALIFY observations >= 5
