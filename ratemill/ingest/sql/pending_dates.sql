SELECT feed_id, requested_date FROM (${load_calendar})
EXCEPT
SELECT feed_id, rate_date FROM fact_rates
