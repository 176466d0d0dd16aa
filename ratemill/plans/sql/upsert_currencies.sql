WITH rates AS (${loadable_rates})
SELECT merged.*,
       CASE WHEN stored.feed_id IS NULL THEN 'inserted'
            WHEN merged <> stored THEN 'updated'
            WHEN named THEN 'unchanged'
            ELSE 'untouched'
       END AS outcome
FROM (${merged_currencies(rates, load_seq)}) AS merged
LEFT JOIN dim_currency AS stored USING (feed_id, currency_code)
LEFT JOIN (SELECT DISTINCT feed_id, currency_code, true AS named FROM rates)
    USING (feed_id, currency_code)
