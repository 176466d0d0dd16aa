SELECT feed_id, currency_code, iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal
FROM $1
QUALIFY row_number() OVER (PARTITION BY feed_id, currency_code ORDER BY $2 DESC, pos DESC) = 1
