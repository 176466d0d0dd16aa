WITH revisions AS (
    SELECT *, lag(rate) OVER deliveries AS old_rate, lag(diff) OVER deliveries AS old_diff
    FROM (${parse_rates})
    WINDOW deliveries AS (PARTITION BY feed_id, currency_code, rate_date ORDER BY batch_seq, pos)
    QUALIFY rate <> old_rate OR diff <> old_diff
        OR rate_per_unit <> lag(rate_per_unit) OVER deliveries
)
SELECT feed_id, currency_code, rate_date,
       row_number() OVER (
           PARTITION BY feed_id, currency_code, rate_date ORDER BY batch_seq, pos
       )::INT
           AS revision_no,
       batch_seq, pos, old_rate, rate AS new_rate, old_diff, diff AS new_diff
FROM revisions
