WITH ended AS (
    SELECT *, coalesce(backfill_end, (SELECT max(requested_date) FROM payloads)) AS window_end
    FROM feeds
)
SELECT feed_id,
       coalesce(backfill_start, window_end - 365 * coalesce(backfill_years, 2)) AS window_start,
       window_end,
       coalesce(window_start <= window_end, false) AS window_valid
FROM ended
