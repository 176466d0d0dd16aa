WITH RECURSIVE links AS MATERIALIZED (
    SELECT feed_id, unnest([code_a, code_b]) AS member, unnest([code_b, code_a]) AS neighbour
    FROM (${change_correlation})
    WHERE round(correlation, 6) >= 0.9
),
reached AS (
    SELECT DISTINCT feed_id, currency_code, currency_code AS member FROM fact_rates
    UNION
    SELECT feed_id, currency_code, neighbour FROM reached JOIN links USING (feed_id, member)
)
SELECT feed_id, currency_code, min(member) AS bloc_code, count(*) AS bloc_size
FROM reached
GROUP BY ALL
