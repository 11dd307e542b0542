WITH fields AS (
    SELECT topic, arrived_at, f.key AS field_name, f.type AS kind
    FROM ${message_bodies} m, json_each(m.body) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY topic, partition_no, msg_offset, f.key)
),
declared AS (
    SELECT 'customers_topic' AS topic, column_name FROM (DESCRIBE bank_customers)
    UNION ALL SELECT 'accounts_topic', column_name FROM (DESCRIBE bank_accounts)
    UNION ALL SELECT 'transactions_topic', column_name FROM (DESCRIBE bank_transactions)
)
SELECT
    f.topic, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    column_name IS NOT NULL AS in_schema
FROM fields f
LEFT JOIN declared d ON d.topic = f.topic AND column_name = field_name
GROUP BY ALL
