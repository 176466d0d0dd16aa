WITH asked AS (
    SELECT a.*, home_currency,
           amount IS NOT NULL AND amount_date IS NOT NULL
               AND currency_code IS NOT NULL AND target_code IS NOT NULL AS complete
    FROM amounts a LEFT JOIN feeds USING (feed_id)
),
legs AS (
    SELECT amount_id, side,
           CASE WHEN code = home_currency THEN 1 ELSE rate_per_unit END::DECIMAL(18, 6) AS rate,
           CASE WHEN code IS DISTINCT FROM home_currency THEN rate_date END AS rate_date
    FROM (
        SELECT *, unnest(['source', 'target']) AS side, unnest([currency_code, target_code]) AS code
        FROM asked WHERE complete
    ) a
    ASOF LEFT JOIN fact_rates f
      ON f.feed_id = a.feed_id AND f.currency_code = code AND amount_date >= rate_date
)
SELECT a.amount_id,
       CASE WHEN NOT complete THEN 'incomplete'
            WHEN s.rate IS NULL OR t.rate IS NULL THEN 'no_rate'
            WHEN s.rate <= 0 OR t.rate <= 0 THEN 'bad_rate'
            ELSE 'converted'
       END AS status,
       s.rate AS source_rate, s.rate_date AS source_rate_date,
       t.rate AS target_rate, t.rate_date AS target_rate_date,
       CASE WHEN status = 'converted' THEN (sign(amount) * (
           (2 * ${digits(abs_amount)} * ${digits(s.rate)} // ${digits(t.rate)} + 1) // 2
       ))::DECIMAL(38, 0) * 0.0001 END AS converted_amount
FROM (SELECT *, abs(amount) AS abs_amount FROM asked) a
LEFT JOIN legs s ON s.amount_id = a.amount_id AND s.side = 'source'
LEFT JOIN legs t ON t.amount_id = a.amount_id AND t.side = 'target'
