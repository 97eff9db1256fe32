-- A line total; null if it is too large.
try_cast(round($value, 2) AS DECIMAL(14, 2))
