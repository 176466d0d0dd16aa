WITH rates AS (
    FROM (${snapshot_rates})
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, currency_code, rate_date ORDER BY requested_date DESC, pos DESC
    ) = 1
),
-- A half that was rounded away to an odd digit goes back by one.
changes AS (
    SELECT *, pct_change % 0.0002 <> 0
              AND (pct_change - sign(pct_change) * 0.00005) * prev_rate_per_unit
                  = 100 * (rate_per_unit::DECIMAL(24, 6) - prev_rate_per_unit) AS odd_half
    FROM (${with_change(rates)})
)
SELECT feed_id, rate_date, currency_code, name_en, name_ru, nominal, rate::DOUBLE AS rate,
       rate_per_unit::DOUBLE AS rate_per_unit, diff::DOUBLE AS diff,
       prev_rate_per_unit::DOUBLE AS prev_rate_per_unit,
       (pct_change - odd_half::INT * sign(pct_change) * 0.0001)::DOUBLE AS pct_change
FROM changes
