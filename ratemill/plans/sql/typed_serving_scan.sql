SELECT feed_id, rate_date, currency_code, name_en, name_ru, nominal, rate::DOUBLE AS rate,
       rate_per_unit::DOUBLE AS rate_per_unit, diff::DOUBLE AS diff,
       prev_rate_per_unit::DOUBLE AS prev_rate_per_unit, pct_change::DOUBLE AS pct_change
FROM (${rates_with_change})
