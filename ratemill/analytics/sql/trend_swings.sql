WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT feed_id, currency_code, rate_date AS day, rate_per_unit::DECIMAL(24, 6) AS price,
           row_number() OVER (PARTITION BY feed_id, currency_code ORDER BY rate_date) AS n
    FROM fact_rates
    WHERE rate_per_unit > 0
),
-- The search as it stands before row n.
search AS (
    SELECT feed_id, currency_code, n, true AS rising, day AS best_day, price AS best
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT feed_id, currency_code, n + 1, rising <> reverses,
           if(reverses OR extends, day, best_day), if(reverses OR extends, price, best)
    FROM (
        SELECT *, if(rising, price > best, price < best) AS extends,
               if(rising, price <= best * 0.97, price >= best * 1.03) AS reverses
        FROM search JOIN numbered USING (feed_id, currency_code, n)
    )
)
SELECT feed_id, currency_code, best_day AS rate_date, best::DECIMAL(18, 6) AS rate_per_unit,
       if(rising, 'peak', 'trough') AS kind, day AS confirmed_date
FROM search JOIN numbered USING (feed_id, currency_code, n)
WHERE if(rising, price <= best * 0.97, price >= best * 1.03)
