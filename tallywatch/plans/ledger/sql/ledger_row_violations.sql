WITH checked AS (
    SELECT
        transaction_id, account_id, ${cents:closing_balance} AS reported,
        ${cents:opening_balance}
            + CASE WHEN transaction_type IN ('deposit', 'payment') THEN 1 ELSE -1 END
            * ${cents:amount} AS expected
    FROM ${distinct_transactions}
)
SELECT
    transaction_id, account_id, expected::DOUBLE AS expected_closing,
    (reported - expected)::DOUBLE AS difference
FROM checked
WHERE reported <> expected
