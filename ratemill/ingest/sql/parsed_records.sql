WITH arrays AS MATERIALIZED (
    SELECT * FROM payloads WHERE fetch_error IS NULL AND ${array_length(body)} > 0
),
elements AS (
    SELECT batch_seq, feed_id, requested_date,
           unnest(range(json_array_length(body)::INT))::INT AS pos,
           unnest(json_extract(body, '$[*]')) AS element
    FROM arrays
),
texts AS MATERIALIZED (
    SELECT *,
           ${field_text(Ccy)} AS currency_code,
           ${field_text(Code)} AS iso_numeric,
           ${field_text(CcyNm_EN)} AS name_en,
           ${field_text(CcyNm_RU)} AS name_ru,
           ${field_text(CcyNm_UZ)} AS name_uz,
           ${field_text(CcyNm_UZC)} AS name_uz_cyrillic,
           regexp_extract(${field_text(Nominal)}, '^\+?\d+$') AS nominal_text,
           regexp_extract(${field_text(Rate)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
               AS rate_text,
           regexp_extract(${field_text(Diff)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
               AS diff_text,
           regexp_extract(${field_text(Date)}, '^\d\d?\.\d\d?\.\d{4}$') AS date_text
    FROM elements
),
typed AS MATERIALIZED (
    SELECT *,
           nullif(try_cast(nominal_text AS INT), 0) AS nominal,
           try_cast(rate_text AS DECIMAL(18, 4)) AS rate,
           try_cast(rate_text AS DECIMAL(26, 12)) AS unrounded,
           try_cast(${rounded_quotient(unrounded, nominal, 0.000001)} AS DECIMAL(18, 6))
               AS rate_per_unit,
           try_cast(diff_text AS DECIMAL(18, 4)) AS diff,
           try_strptime(date_text, '%d.%m.%Y')::DATE AS rate_date
    FROM texts
)
SELECT *,
       CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN nominal IS NULL THEN 'Nominal'
            WHEN rate IS NULL OR rate_per_unit IS NULL THEN 'Rate'
            WHEN currency_code IS NULL OR length(currency_code) > 3 THEN 'Ccy'
            WHEN iso_numeric IS NULL OR length(iso_numeric) > 3 THEN 'Code'
            WHEN name_en IS NULL THEN 'CcyNm_EN'
            WHEN name_ru IS NULL THEN 'CcyNm_RU'
            WHEN name_uz IS NULL THEN 'CcyNm_UZ'
            WHEN name_uz_cyrillic IS NULL THEN 'CcyNm_UZC'
            WHEN diff IS NULL THEN 'Diff'
            WHEN rate_date IS NULL THEN 'Date'
       END AS reject_reason
FROM typed
