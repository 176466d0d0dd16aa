WITH days AS (
    SELECT feed_id, window_start + unnest(range(window_end - window_start + 1))::INT
        AS requested_date
    FROM (${backfill_windows})
)
SELECT *, isodow(requested_date) > 5 AS is_weekend FROM days
