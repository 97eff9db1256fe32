CASE WHEN regexp_full_match($value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND $value >= '0001' THEN try_cast($value AS TIMESTAMP)
END
