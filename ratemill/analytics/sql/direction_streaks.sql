WITH runs AS (
    SELECT *,
           CASE sign(pct_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction,
           row_number() OVER (PARTITION BY feed_id, currency_code ORDER BY rate_date)
               - row_number() OVER (
                   PARTITION BY feed_id, currency_code, direction ORDER BY rate_date
               )
               AS run
    FROM (${daily_change})
)
SELECT feed_id, currency_code, min(rate_date) AS start_date, max(rate_date) AS end_date,
       direction, count(*) AS observations
FROM runs
WHERE direction IS NOT NULL
GROUP BY feed_id, currency_code, direction, run
HAVING observations >= 5
