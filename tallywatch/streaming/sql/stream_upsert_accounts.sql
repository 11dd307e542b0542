WITH line_up AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at NULLS FIRST, partition_no, msg_offset) AS place
    FROM (FROM ${distinct_accounts} UNION ALL BY NAME FROM ${account_messages})
)
SELECT
    account_id, arg_max(customer_id, place) AS customer_id,
    arg_max(account_type, place) AS account_type, arg_max(account_number, place) AS account_number,
    arg_max(created_at, place) AS created_at, arg_max(balance, place) AS balance,
    max(arrived_at) AS updated_at
FROM line_up
WHERE account_id IS NOT NULL
GROUP BY account_id
