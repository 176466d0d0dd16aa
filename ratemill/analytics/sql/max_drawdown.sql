WITH peaks AS (
    SELECT *, max(rate_per_unit) OVER (
        PARTITION BY feed_id, currency_code ORDER BY rate_date
    ) AS peak
    FROM fact_rates
    WHERE rate_per_unit > 0
),
worst AS (
    SELECT feed_id, currency_code, peak AS top, rate_date AS bottom_date,
           -${percent_change(rate_per_unit, peak)} AS drawdown_pct
    FROM peaks
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, currency_code ORDER BY drawdown_pct DESC, rate_date
    ) = 1
)
SELECT feed_id, currency_code, drawdown_pct,
       min(rate_date) FILTER (drawdown_pct > 0 AND rate_per_unit = top) AS peak_date,
       min(bottom_date) FILTER (drawdown_pct > 0) AS trough_date,
       min(rate_date) FILTER (drawdown_pct > 0 AND rate_per_unit >= top AND rate_date > bottom_date)
           AS recovery_date
FROM worst JOIN peaks USING (feed_id, currency_code)
GROUP BY ALL
