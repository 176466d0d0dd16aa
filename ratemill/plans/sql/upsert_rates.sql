WITH rates AS (${loadable_rates})
SELECT m.*,
       CASE WHEN s.rate IS NULL THEN 'inserted'
            WHEN (m.rate, m.rate_per_unit, m.diff) <> (s.rate, s.rate_per_unit, s.diff)
                THEN 'updated'
            WHEN named THEN 'unchanged'
            ELSE 'untouched'
       END AS outcome
FROM (${merged_facts(fact_rates, rates, load_seq)}) m
LEFT JOIN fact_rates s USING (feed_id, currency_code, rate_date)
LEFT JOIN (SELECT DISTINCT feed_id, currency_code, rate_date, true AS named FROM rates)
    USING (feed_id, currency_code, rate_date)
