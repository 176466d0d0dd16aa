WITH centred AS (
    SELECT *, median(pct_change::DECIMAL(30, 6)) OVER series AS median_change
    FROM (${known_changes})
    WINDOW series AS (PARTITION BY feed_id, currency_code)
    QUALIFY count(*) OVER series >= 20
)
SELECT feed_id, currency_code, rate_date, pct_change, median_change,
       (median(abs(pct_change - median_change)) OVER (PARTITION BY feed_id, currency_code))
           ::DECIMAL(30, 6) AS mad
FROM centred
QUALIFY abs(pct_change - median_change) >= 1 AND abs(pct_change - median_change) > 10 * mad
