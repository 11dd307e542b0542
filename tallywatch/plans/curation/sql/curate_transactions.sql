SELECT
    transaction_id, account_id, account_type, event_time, event_time::DATE AS event_date,
    cents::DOUBLE AS amount, transaction_type, merchant, location, is_foreign, is_high_risk_country,
    if(isnan(opening_balance), NULL, opening_balance) AS opening_balance,
    if(isnan(closing_balance), NULL, closing_balance) AS closing_balance,
    is_fraud,
    [piece FOR piece IN string_split(fraud_reasons, ', ') IF piece <> ''] AS reasons
FROM ${valid_transactions}
