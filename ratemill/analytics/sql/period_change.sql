WITH ends AS (
    SELECT feed_id, currency_code, name_en,
           arg_min(rate_per_unit, rate_date)::DECIMAL(24, 6) AS opening,
           arg_max(rate_per_unit, rate_date) AS closing
    FROM fact_rates
    JOIN dim_currency USING (feed_id, currency_code)
    JOIN (${latest_dates}) USING (feed_id)
    WHERE latest_date - rate_date <= 90
    GROUP BY ALL
),
changes AS (
    SELECT *, ${rounded_quotient(100 * (closing - opening), opening, 0.01)} AS change FROM ends
)
SELECT feed_id,
       row_number() OVER (
           PARTITION BY feed_id ORDER BY change DESC NULLS LAST, currency_code
       )::INT AS place,
       currency_code, name_en, change::DECIMAL(28, 2) AS pct_change_90d
FROM changes
