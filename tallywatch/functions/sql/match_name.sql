nullif(lower(trim($1, ' ')), '')
