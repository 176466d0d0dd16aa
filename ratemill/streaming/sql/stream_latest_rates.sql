SELECT * EXCLUDE (prev_rate_per_unit), ${direction_color(pct_change)} AS color
FROM (${stream_daily_change})
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY feed_id, currency_code)
