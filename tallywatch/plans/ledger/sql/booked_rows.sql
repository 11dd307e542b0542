WITH running AS (
    SELECT t.*, ${cents:a.balance} - sum(CASE WHEN is_inflow THEN 0 ELSE cents END) OVER (
        PARTITION BY t.account_id ORDER BY event_time, transaction_id
    ) AS closing
    FROM $1 t
    JOIN ${distinct_accounts} a ON a.account_id = t.account_id AND ${is_money:a.balance}
)
SELECT
    *,
    (CASE WHEN is_inflow THEN closing - cents ELSE closing + cents END)::DOUBLE AS ledger_opening,
    closing::DOUBLE AS ledger_closing
FROM running
