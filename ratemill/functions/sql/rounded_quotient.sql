-- The first argument over the second, rounded to the third with halves away from zero.
-- DuckDB divides decimals as doubles, so this works on their digits as integers.
(sign($1) * sign($2) * (
    (2 * replace(abs($1)::DECIMAL(38, 12)::VARCHAR, '.', '')::HUGEINT * (1 / $3)::HUGEINT
        // nullif(replace(abs($2)::DECIMAL(38, 12)::VARCHAR, '.', '')::HUGEINT, 0) + 1) // 2
))::DECIMAL(30, 0) * $3
