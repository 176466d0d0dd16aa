WITH runs AS (
    SELECT unnest([today - isodow(today)::INTEGER, today]) AS run_date
    FROM (SELECT max(requested_date) AS today FROM payloads)
    WHERE today IS NOT NULL
),
answers AS (
    SELECT feed_id, run_date, batch_seq
    FROM payloads JOIN runs ON requested_date <= run_date
    WHERE fetch_error IS NOT NULL OR (${array_length(body)}) IS DISTINCT FROM 0
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, run_date ORDER BY requested_date DESC, batch_seq DESC
    ) = 1
),
deliveries AS (
    SELECT feed_id, currency_code, rate_date, rate, run_date AS loaded_on, pos
    FROM (${parse_rates}) JOIN answers USING (feed_id, batch_seq)
    UNION ALL
    SELECT feed_id, currency_code, rate_date, rate, DATE '0001-01-01', 0 FROM fact_rates
),
stored AS (
    SELECT feed_id, run_date, arg_max(rate, (loaded_on, pos)) AS rate
    FROM deliveries JOIN runs ON loaded_on <= run_date
    GROUP BY feed_id, run_date, currency_code, rate_date
),
totals AS (SELECT feed_id, run_date, count(*) AS n, sum(rate) AS total FROM stored GROUP BY ALL)
SELECT feed_id, run_date,
       CASE WHEN outcome IS NULL OR outcome IN ('fetch_error', 'bad_body') THEN 'failed'
            WHEN valid_records = 0 THEN 'no_rates'
            ELSE 'loaded'
       END AS outcome,
       published_date, coalesce(n, 0) AS fact_rows, coalesce(total, 0)::DECIMAL(28, 4) AS rate_sum
FROM (SELECT feed_id, run_date FROM feeds, runs)
LEFT JOIN answers USING (feed_id, run_date)
LEFT JOIN (${payload_outcomes}) USING (feed_id, batch_seq)
LEFT JOIN totals USING (feed_id, run_date)
