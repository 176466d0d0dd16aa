SELECT feed_id, currency_code, rate_date, lag(rate_date) OVER series AS prev_date, diff,
       (rate::DECIMAL(19, 4) - lag(rate) OVER series)::DECIMAL(19, 4) AS expected_diff,
       (diff - expected_diff)::DECIMAL(20, 4) AS discrepancy
FROM fact_rates
WINDOW series AS (PARTITION BY feed_id, currency_code ORDER BY rate_date)
QUALIFY discrepancy <> 0
