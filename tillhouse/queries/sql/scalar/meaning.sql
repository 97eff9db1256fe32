-- Equal for all spellings of one time or one plain decimal.
coalesce(
    $time($value)::VARCHAR,
    CASE WHEN regexp_full_match($value, '[+-]?\d+(\.\d+)?')
        THEN try_cast($value AS DECIMAL(38, 6))::VARCHAR
    END,
    $value
)
