WITH days AS (
    SELECT feed_id, rate_date, list(currency_code) AS codes,
           lag(codes) OVER feed AS codes_before, lag(rate_date) OVER feed AS date_before
    FROM fact_rates
    GROUP BY feed_id, rate_date
    WINDOW feed AS (PARTITION BY feed_id ORDER BY rate_date)
)
SELECT feed_id, rate_date, len(codes) AS currencies,
       len([n FOR n IN range(1, rate_date - date_before) IF isodow(date_before + n::INT) <= 5])::INT
           AS missed_weekdays,
       if(date_before IS NULL, NULL, len([c FOR c IN codes IF NOT list_contains(codes_before, c)]))
           AS added,
       len([c FOR c IN codes_before IF NOT list_contains(codes, c)]) AS dropped
FROM days
