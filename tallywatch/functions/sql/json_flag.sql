CASE WHEN json_type(body, '$1') = 'BOOLEAN' THEN (body ->> '$1')::BOOLEAN END
