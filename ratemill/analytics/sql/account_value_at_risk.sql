WITH exposures AS (FROM (${balance_revaluation}) QUALIFY month_end = max(month_end) OVER ()),
changes AS (${known_changes}),
losses AS (
    SELECT feed_id, account_id,
           -sum(closing_value::DOUBLE * coalesce(pct_change, 0)::DOUBLE / 100) AS loss
    FROM exposures
    JOIN (SELECT DISTINCT feed_id, rate_date FROM changes) USING (feed_id)
    LEFT JOIN changes USING (feed_id, currency_code, rate_date)
    GROUP BY feed_id, account_id, rate_date
),
worst AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, account_id) AS scenarios
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY feed_id, account_id ORDER BY loss DESC)
        <= ceil(scenarios / 20)
)
SELECT feed_id, account_id, scenarios, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM worst
GROUP BY ALL
