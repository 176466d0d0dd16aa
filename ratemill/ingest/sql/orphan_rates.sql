SELECT feed_id, currency_code, count(*) AS orphan_rows,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM staged_rates ANTI JOIN dim_currency USING (feed_id, currency_code)
WHERE currency_code IS NOT NULL
GROUP BY ALL
