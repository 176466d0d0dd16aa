SELECT *, ${direction_color(latest_pct_change)} AS color
FROM (
    SELECT selection_id, max(rate_date) AS latest_date,
           CASE WHEN count(DISTINCT rate_per_unit) = 1
               THEN max(rate_per_unit) END AS latest_rate_per_unit,
           CASE WHEN count(DISTINCT pct_change) = 1 AND count(pct_change) = count(*)
                THEN max(pct_change) END AS latest_pct_change
    FROM selections LEFT JOIN (${latest_covered_rows}) USING (selection_id)
    GROUP BY selection_id
)
