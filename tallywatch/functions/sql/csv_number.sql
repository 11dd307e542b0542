CASE
    WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
    THEN try_cast($1 AS DOUBLE)
END
