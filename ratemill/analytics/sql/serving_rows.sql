SELECT feed_id, rate_date, currency_code, name_en, name_ru, nominal,
       rate, rate_per_unit, diff, prev_rate_per_unit, pct_change
FROM (${with_change($1)}) JOIN $2 USING (feed_id, currency_code)
