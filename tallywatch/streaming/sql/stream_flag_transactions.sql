WITH limited AS (
    SELECT *, ${amount_threshold:bank_transactions} AS threshold FROM ${transaction_messages}
)
SELECT partition_no, msg_offset, transaction_id, account_id, amount, threshold, reason
FROM ${standard_rules:limited}
WHERE is_flagged
