SELECT *, (${rounded_quotient(rate, nominal, 0.000001)})::DECIMAL(18, 6) AS rate_per_unit
FROM (${checked_rows})
WHERE loadable
