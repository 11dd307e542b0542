WITH bookings AS (
    SELECT DISTINCT ON (account_id, transaction_id)
        account_id, transaction_id, arrived_at, partition_no, msg_offset,
        ${cents:balance} AS start, ${cents:amount} AS cents,
        transaction_type IN ('deposit', 'payment') AS is_inflow
    FROM ${transaction_messages} t
    JOIN ${distinct_accounts} a USING (account_id)
    WHERE transaction_id IS NOT NULL AND ${is_money:amount} AND ${is_money:balance}
    ORDER BY arrived_at, partition_no, msg_offset
),
running AS (
    SELECT
        *, row_number() OVER arrivals AS entry_no,
        start - sum(if(is_inflow, 0, cents)) OVER arrivals AS closing
    FROM bookings
    WINDOW arrivals AS (PARTITION BY account_id ORDER BY arrived_at, partition_no, msg_offset)
)
SELECT
    account_id, entry_no, transaction_id,
    if(is_inflow, closing - cents, closing + cents)::DOUBLE AS ledger_opening,
    closing::DOUBLE AS ledger_closing
FROM running
