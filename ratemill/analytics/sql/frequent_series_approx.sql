SELECT feed_id, currency_code, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM staged_rates
WHERE currency_code IS NOT NULL
GROUP BY feed_id, currency_code
QUALIFY deliveries >= 0.005 * total_rows
