WITH counts AS (
    SELECT feed_id,
           count(*) FILTER (not_null) AS not_null,
           count(*) FILTER (code_length) AS code_length,
           count(*) FILTER (nominal_positive) AS nominal_positive,
           count(*) FILTER (numeric_range) AS numeric_range,
           count(rate_date || currency_code) - count(DISTINCT rate_date || currency_code)
               AS unique_key
    FROM (${checked_rows})
    GROUP BY feed_id
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed_id)) INTO NAME rule_name VALUE violations)
WHERE violations > 0
