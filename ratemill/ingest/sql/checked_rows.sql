SELECT *,
       (currency_code || iso_numeric || name_en || name_ru || name_uz || name_uz_cyrillic
           || nominal || rate || diff || rate_date) IS NULL AS not_null,
       length(currency_code) > 3 OR length(iso_numeric) > 3 AS code_length,
       nominal <= 0 AS nominal_positive,
       nominal > 0 AND abs(rate) >= nominal::DECIMAL(24, 0) * 1000000000000 AS numeric_range,
       NOT (not_null OR code_length OR nominal_positive OR numeric_range) AS loadable
FROM staged_rates
