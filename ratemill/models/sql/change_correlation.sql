WITH changes AS (${known_changes})
SELECT feed_id, a.currency_code AS code_a, b.currency_code AS code_b, count(*) AS observations,
       CASE WHEN min(a.pct_change) < max(a.pct_change) AND min(b.pct_change) < max(b.pct_change)
            THEN corr(a.pct_change, b.pct_change) END AS correlation
FROM changes a JOIN changes b USING (feed_id, rate_date)
WHERE a.currency_code < b.currency_code
GROUP BY ALL
HAVING observations >= 20
