WITH valid AS ${valid_transactions}
SELECT transaction_id, account_id, event_time, ledger_opening, ledger_closing
FROM ${booked_rows:valid}
