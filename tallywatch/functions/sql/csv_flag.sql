CASE lower($1) WHEN 'true' THEN true WHEN 'false' THEN false END
