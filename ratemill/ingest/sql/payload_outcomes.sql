WITH counted AS (
    SELECT batch_seq,
           count(*) FILTER (reject_reason IS NULL) AS valid,
           count(reject_reason) AS rejected,
           list(rate_date) FILTER (reject_reason IS NULL) AS dates
    FROM (${parsed_records})
    GROUP BY batch_seq
)
SELECT batch_seq, feed_id, requested_date,
       CASE WHEN fetch_error IS NOT NULL THEN 'fetch_error'
            WHEN ${array_length(body)} IS NULL THEN 'bad_body'
            WHEN valid IS NULL THEN 'empty'
            WHEN valid = 0 THEN 'all_rejected'
            WHEN NOT list_contains(dates, requested_date) THEN 'repeat'
            ELSE 'fresh'
       END AS outcome,
       coalesce(valid, 0) AS valid_records,
       coalesce(rejected, 0) AS rejected_records,
       list_max(dates) AS published_date
FROM payloads LEFT JOIN counted USING (batch_seq)
