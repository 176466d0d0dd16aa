SELECT feed_id,
       row_number() OVER (
           PARTITION BY feed_id ORDER BY abs(pct_change) DESC, currency_code
       )::INT AS place,
       currency_code, name_en, rate_per_unit, pct_change
FROM (${rates_with_change}) JOIN (${latest_dates}) USING (feed_id)
WHERE rate_date = latest_date AND pct_change IS NOT NULL
QUALIFY place <= 5
