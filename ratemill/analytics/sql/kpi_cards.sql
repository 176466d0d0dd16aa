SELECT selection_id, currency_code, rate_date AS latest_date, rate_per_unit AS latest_rate_per_unit,
       pct_change AS latest_pct_change, ${direction_color(pct_change)} AS color
FROM (${covered_rows})
WHERE currency_code IN ${headline_currencies}
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY selection_id, currency_code)
