SELECT * FROM dim_currency ANTI JOIN $1 USING (feed_id, currency_code)
UNION ALL
(${last_currencies($1, $2)})
