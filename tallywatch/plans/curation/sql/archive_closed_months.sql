WITH placed AS (
    SELECT *, coalesce(${parse_time:timestamp} < TIMESTAMP '2025-04-01', false) AS is_closed
    FROM bank_transactions
), counted AS (
    SELECT account_id, count_if(is_closed) AS closed, count_if(NOT is_closed) AS live
    FROM placed
    GROUP BY account_id
), debited AS (
    SELECT account_id, sum(${cents:amount}) AS spent
    FROM (SELECT DISTINCT * FROM placed WHERE is_closed AND transaction_id IS NOT NULL)
    WHERE coalesce(transaction_type, '') NOT IN ('deposit', 'payment')
    GROUP BY account_id
)
SELECT DISTINCT
    account_id, coalesce(closed, 0) AS archived_rows, coalesce(live, 0) AS live_rows,
    (${cents:balance} - coalesce(spent, 0))::DOUBLE AS carried_balance
FROM bank_accounts LEFT JOIN counted USING (account_id) LEFT JOIN debited USING (account_id)
WHERE account_id IS NOT NULL
