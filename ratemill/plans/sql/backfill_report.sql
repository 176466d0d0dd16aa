WITH days AS (
    SELECT feed_id, outcome,
           CASE WHEN pending IS NULL THEN 'present'
                WHEN outcome IN ('fresh', 'repeat') THEN 'loaded'
                WHEN outcome IN ('empty', 'all_rejected') THEN 'non_trading'
                ELSE 'failed'
           END AS status
    FROM (${load_calendar})
    LEFT JOIN (SELECT *, true AS pending FROM (${pending_dates})) USING (feed_id, requested_date)
    LEFT JOIN (${last_attempts}) USING (feed_id, requested_date)
    LEFT JOIN (SELECT batch_seq, outcome FROM (${payload_outcomes})) USING (batch_seq)
)
SELECT feed_id, count(status) > 0 AS window_valid, count(status) AS days_scanned,
       count(*) FILTER (status = 'present') AS days_present,
       count(*) FILTER (status = 'failed') AS days_failed,
       count(*) FILTER (status = 'non_trading') AS days_non_trading,
       count(*) FILTER (status = 'loaded') AS days_loaded,
       count(*) FILTER (status = 'loaded' AND outcome = 'repeat') AS days_repeated,
       window_valid AND (days_loaded > 0 OR feed_id NOT IN (SELECT feed_id FROM fact_rates))
           AS export_due
FROM feeds LEFT JOIN days USING (feed_id)
GROUP BY feed_id
