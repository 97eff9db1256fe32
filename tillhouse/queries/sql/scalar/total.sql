coalesce(sum($value), 0)::DECIMAL(24, 2)
