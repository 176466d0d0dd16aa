WITH days AS (
    SELECT feed_id, currency_code,
           first_date + unnest(range(latest_date - first_date + 1))::INT AS calendar_date
    FROM (SELECT feed_id, currency_code, min(rate_date) AS first_date FROM fact_rates GROUP BY ALL)
    JOIN (${latest_dates}) USING (feed_id)
)
SELECT days.*, rate_date, rate_per_unit, (calendar_date - rate_date)::INT AS age_days
FROM days ASOF JOIN fact_rates f
  ON days.feed_id = f.feed_id AND days.currency_code = f.currency_code
      AND calendar_date >= rate_date
