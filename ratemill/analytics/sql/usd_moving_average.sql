SELECT feed_id, rate_date, rate_per_unit, ma_7d
FROM (${moving_average_history}) JOIN dim_currency USING (feed_id, currency_code)
WHERE currency_code = 'USD'
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY rate_date DESC) <= 60
