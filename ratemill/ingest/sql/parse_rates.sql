SELECT batch_seq, pos, requested_date, feed_id, currency_code, iso_numeric,
       name_en, name_ru, name_uz, name_uz_cyrillic, nominal, rate, rate_per_unit, diff, rate_date
FROM (${parsed_records})
WHERE reject_reason IS NULL
