replace(($1)::VARCHAR, '.', '')::HUGEINT
