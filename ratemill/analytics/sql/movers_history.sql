SELECT feed_id, rate_date,
       row_number() OVER (
           PARTITION BY feed_id, rate_date ORDER BY abs(pct_change) DESC, currency_code
       )::INT AS place,
       currency_code, pct_change
FROM (${known_changes})
QUALIFY place <= 5
