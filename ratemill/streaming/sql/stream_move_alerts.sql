WITH arrivals AS (
    SELECT DISTINCT load_seq, pos, s.feed_id, s.currency_code, s.rate_date, s.rate_per_unit,
           f.rate_date AS baseline_date, f.rate_per_unit AS baseline_rate
    FROM (${loadable_rates}) s ASOF JOIN fact_rates f
      ON s.feed_id = f.feed_id AND s.currency_code = f.currency_code AND s.rate_date > f.rate_date
)
SELECT *, ${percent_change(rate_per_unit, baseline_rate)} AS move_pct
FROM arrivals
WHERE abs(move_pct) >= 5
