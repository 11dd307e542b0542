SELECT
    *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
