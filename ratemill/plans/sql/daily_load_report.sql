WITH written AS (
    SELECT feed_id, count(DISTINCT currency_code) AS currencies,
           count(*) - count(rate) AS inserted, count(rate) AS replaced
    FROM (SELECT DISTINCT feed_id, currency_code, rate_date FROM (${latest_snapshot}))
    LEFT JOIN fact_rates USING (feed_id, currency_code, rate_date)
    GROUP BY feed_id
),
exported AS (SELECT feed_id, count(*) AS n FROM (${daily_load}) GROUP BY feed_id)
SELECT feed_id, requested_date,
       CASE WHEN outcome IN ('fetch_error', 'bad_body') THEN 'failed'
            WHEN valid_records = 0 THEN 'no_rates'
            ELSE 'loaded'
       END AS outcome,
       coalesce(currencies, 0) AS currencies_written, coalesce(inserted, 0) AS facts_inserted,
       coalesce(replaced, 0) AS facts_replaced, coalesce(n, 0) AS rows_exported
FROM (${payload_outcomes}) LEFT JOIN written USING (feed_id) LEFT JOIN exported USING (feed_id)
WHERE batch_seq IN (${newest_payloads})
