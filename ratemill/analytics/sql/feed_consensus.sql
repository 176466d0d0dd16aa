WITH markets AS (
    SELECT home_currency, currency_code, rate_date, count(*) AS feed_count,
           list(rate_per_unit::DECIMAL(24, 6) ORDER BY rate_per_unit) AS prices
    FROM fact_rates JOIN feeds USING (feed_id)
    WHERE rate_per_unit > 0 AND home_currency IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (prices),
       ((prices[(feed_count + 1) // 2] + prices[feed_count // 2 + 1]) * 0.5)::DECIMAL(19, 7)
           AS median_rate,
       prices[1]::DECIMAL(18, 6) AS low_rate,
       prices[-1]::DECIMAL(18, 6) AS high_rate,
       len([price FOR price IN prices IF abs(price - median_rate) * 50 > median_rate])
           AS stray_feeds
FROM markets
WHERE feed_count >= 2
