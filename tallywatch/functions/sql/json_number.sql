CASE
    WHEN json_type(body, '$1') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (body ->> '$1')::DOUBLE
END
