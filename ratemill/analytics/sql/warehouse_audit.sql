WITH rates AS (${parse_rates}),
published AS (${last_facts(rates, batch_seq)})
SELECT feed_id, currency_code, rate_date,
       CASE WHEN s.rate IS NULL THEN 'not_stored'
            WHEN p.rate IS NULL THEN 'not_published'
            ELSE 'differs'
       END AS finding,
       s.rate AS stored_rate, p.rate AS published_rate
FROM (FROM fact_rates SEMI JOIN published USING (feed_id, rate_date)) s
FULL JOIN published p USING (feed_id, currency_code, rate_date)
WHERE (s.rate, s.rate_per_unit, s.diff) IS DISTINCT FROM (p.rate, p.rate_per_unit, p.diff)
