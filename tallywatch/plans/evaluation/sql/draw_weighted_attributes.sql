SELECT
    transaction_id,
    ['purchase', 'transfer', 'withdrawal', 'deposit', 'payment'][
        1 + floor(5 * ${uniform:type})::INTEGER
    ] AS transaction_type,
    ${uniform:foreign} < 0.1 AS is_foreign,
    ${uniform:foreign} < 0.1 AND ${uniform:risk} < 0.05 AS is_high_risk_country
FROM ${distinct_transactions}
