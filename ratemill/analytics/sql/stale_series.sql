SELECT feed_id, currency_code, name_en, max(rate_date) AS last_date,
       arg_max(rate_per_unit, rate_date) AS last_rate_per_unit,
       min(latest_date - rate_date)::INT AS days_behind
FROM dim_currency
LEFT JOIN fact_rates USING (feed_id, currency_code)
LEFT JOIN (${latest_dates}) USING (feed_id)
GROUP BY ALL
HAVING days_behind IS DISTINCT FROM 0
