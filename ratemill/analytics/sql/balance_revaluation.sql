WITH positive AS (FROM fact_rates WHERE rate_per_unit > 0),
used AS (
    SELECT a.feed_id, account_id, a.currency_code, last_day(amount_date) AS booked_in, amount,
           round(amount::DECIMAL(28, 4) * rate_per_unit, 4) AS value
    FROM (FROM amounts WHERE amount IS NOT NULL AND amount_date IS NOT NULL) a
    ASOF JOIN positive f
      ON f.feed_id = a.feed_id AND f.currency_code = a.currency_code AND amount_date >= rate_date
),
months AS (
    SELECT last_day(unnest(generate_series(first, last, INTERVAL 1 MONTH))) AS month_end
    FROM (
        SELECT date_trunc('month', min(amount_date)) AS first, max(amount_date) AS last FROM amounts
    )
),
balances AS (
    SELECT feed_id, account_id, currency_code, month_end, sum(amount)::DECIMAL(28, 4) AS balance,
           sum(if(booked_in = month_end, value, 0))::DECIMAL(38, 4) AS booked_value
    FROM used JOIN months ON booked_in <= month_end
    GROUP BY ALL
),
closed AS (
    SELECT b.* EXCLUDE booked_value, rate_per_unit AS closing_rate,
           round(balance * rate_per_unit, 4)::DECIMAL(38, 4) AS closing_value, booked_value
    FROM balances b
    ASOF JOIN positive f
      ON f.feed_id = b.feed_id AND f.currency_code = b.currency_code AND month_end >= rate_date
)
SELECT *, closing_value - booked_value - lag(closing_value, 1, 0) OVER (
    PARTITION BY feed_id, account_id, currency_code ORDER BY month_end
) AS fx_gain
FROM closed
