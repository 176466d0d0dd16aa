(${rounded_quotient(100 * ($1::DECIMAL(24,6) - $2), $2, 0.0001)})::DECIMAL(28, 4)
