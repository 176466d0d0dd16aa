SELECT feed_id, list_position(${headline_currencies}, currency_code) AS place,
       currency_code, name_en, rate_per_unit, pct_change
FROM (${rates_with_change}) JOIN (${latest_dates}) USING (feed_id)
WHERE rate_date = latest_date AND place > 0
