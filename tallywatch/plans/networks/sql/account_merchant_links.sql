WITH pairs AS (
    SELECT account_id, ${match_name:merchant} AS merchant_name, bool_or(is_fraud) AS has_fraud
    FROM bank_transactions
    WHERE account_id IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY account_id, merchant_name
)
SELECT
    'account' AS node_kind, account_id AS node_id, 'merchant' AS other_kind,
    merchant_name AS other_id, has_fraud
FROM pairs
UNION ALL
SELECT 'merchant', merchant_name, 'account', account_id, has_fraud FROM pairs
