WITH records AS (SELECT feed_id, requested_date, reject_reason FROM (${parsed_records})),
days AS (
    SELECT feed_id, requested_date, count(*) AS total_records,
           lag(requested_date) OVER (PARTITION BY feed_id ORDER BY requested_date) AS prev_date
    FROM records
    GROUP BY feed_id, requested_date
),
shares AS (
    SELECT feed_id, requested_date, reject_reason, count(*) AS rejected_records, total_records,
           count(*) / total_records AS reject_share, prev_date
    FROM records JOIN days USING (feed_id, requested_date)
    WHERE reject_reason IS NOT NULL
    GROUP BY feed_id, requested_date, reject_reason, total_records, prev_date
)
SELECT s.*, CASE WHEN s.prev_date IS NOT NULL THEN coalesce(p.reject_share, 0) END AS prev_share
FROM shares s
LEFT JOIN shares p
  ON p.feed_id = s.feed_id AND p.requested_date = s.prev_date AND p.reject_reason = s.reject_reason
