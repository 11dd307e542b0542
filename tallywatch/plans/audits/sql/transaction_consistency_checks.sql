WITH verdicts AS (
    SELECT
        transaction_id,
        ${parse_time:timestamp} IS NULL AS bad_timestamp,
        amount IS NULL OR isnan(amount) OR amount <= 0 AS bad_amount,
        is_high_risk_country AND NOT is_foreign AS risk_without_foreign,
        (is_fraud AND coalesce(fraud_reasons, '') = '') OR (NOT is_fraud AND fraud_reasons <> '')
            AS label_mismatch,
        t.account_type <> a.account_type AS type_mismatch,
        ${parse_time:timestamp} < ${parse_time:created_at} AS before_opening
    FROM ${distinct_transactions} t
    LEFT JOIN ${distinct_accounts} a USING (account_id)
)
SELECT transaction_id, check_name
FROM verdicts UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE transaction_id)))
WHERE failed
