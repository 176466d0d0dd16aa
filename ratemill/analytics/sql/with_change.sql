SELECT *, ${percent_change(rate_per_unit, prev_rate_per_unit)} AS pct_change
FROM (
    SELECT *, lag(rate_per_unit) OVER series AS prev_rate_per_unit
    FROM $1
    WINDOW series AS (PARTITION BY feed_id, currency_code ORDER BY rate_date)
)
