WITH kept AS (
    SELECT *, (iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal) AS attributes
    FROM (${loadable_rates})
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, currency_code, rate_date ORDER BY load_seq DESC, pos DESC
    ) = 1
),
starts AS (
    SELECT * FROM kept
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY feed_id, currency_code ORDER BY rate_date)
)
SELECT feed_id, currency_code, iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal,
       rate_date AS valid_from,
       lead(rate_date) OVER (PARTITION BY feed_id, currency_code ORDER BY rate_date) AS valid_to
FROM starts
