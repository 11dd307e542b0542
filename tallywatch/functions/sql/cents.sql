CASE WHEN ${is_money:$1} THEN $1::VARCHAR::DECIMAL(18, 2) END
