WITH drawn AS (
    SELECT
        *, ${uniform:val} AS v,
        CASE
            WHEN row_number() OVER (ORDER BY md5('42:pick:' || transaction_id), transaction_id)
                <= count(*) OVER () // 20
            THEN floor(5 * ${uniform:kind})::INTEGER
        END AS kind
    FROM ${distinct_transactions}
    WHERE NOT is_fraud
)
SELECT
    transaction_id, account_id, account_type, timestamp,
    CASE kind
        WHEN 0 THEN round(50000 + 50000 * v, 2)
        WHEN 2
            THEN if(${is_money:opening_balance}, round(opening_balance * (0.9 + 0.1 * v), 2), NULL)
        ELSE amount
    END AS amount,
    CASE kind
        WHEN 2 THEN 'withdrawal'
        WHEN 3 THEN if(account_type = 'credit', 'ATM Withdrawal', 'Unusual Transaction')
        ELSE transaction_type
    END AS transaction_type,
    if(kind = 4, ['Vision Corp', 'Pinnacle Ltd', 'Omega LLC'][1 + floor(3 * v)::INTEGER], merchant)
        AS merchant,
    if(kind = 1, ['North Korea', 'Syria', 'Iran'][1 + floor(3 * v)::INTEGER], location) AS location,
    if(kind = 1, true, is_foreign) AS is_foreign,
    if(kind = 1, true, is_high_risk_country) AS is_high_risk_country,
    opening_balance, closing_balance, kind IS NOT NULL AS is_fraud,
    coalesce('simulated_' || [
        'high_amount', 'high_risk_country', 'account_draining', 'unusual_type',
        'blacklisted_merchant'
    ][1 + kind], '') AS fraud_reasons
FROM drawn
