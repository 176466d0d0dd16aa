SELECT feed_id, max(rate_date) AS latest_date FROM fact_rates GROUP BY feed_id
