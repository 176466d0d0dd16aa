SELECT * FROM (${daily_change}) WHERE pct_change IS NOT NULL
