SELECT feed_id, currency_code, rate_date, rate, rate_per_unit, diff
FROM $1
QUALIFY row_number() OVER (
    PARTITION BY feed_id, currency_code, rate_date ORDER BY $2 DESC, pos DESC
) = 1
