WITH split AS (
    SELECT file_name, line_no, [
        nullif(if(regexp_full_match(x, '("[^"]*")+'), replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
    ] AS f
    FROM export_lines
    WHERE len(string_split(line_text, '"')) % 2 = 1
)
SELECT
    file_name, line_no,
    f[1] AS transaction_id, f[2] AS timestamp, ${csv_number:f[3]} AS amount,
    f[4] AS transaction_type, f[5] AS merchant, f[6] AS location,
    ${csv_flag:f[7]} AS is_foreign, ${csv_flag:f[8]} AS is_high_risk_country,
    ${csv_number:f[9]} AS opening_balance, ${csv_number:f[10]} AS closing_balance,
    f[11] AS account_id, f[12] AS account_type_txn, f[13] AS account_type_acct,
    f[14] AS account_number, ${csv_number:f[15]} AS balance, f[16] AS created_at_acct,
    f[17] AS customer_id, f[18] AS name, f[19] AS email, f[20] AS phone, f[21] AS address,
    f[22] AS dob, f[23] AS created_at_cust, ${csv_flag:f[24]} AS is_fraud, f[25] AS fraud_reasons
FROM split
WHERE len(f) = 25 AND f IS DISTINCT FROM [
    'transaction_id', 'timestamp', 'amount', 'transaction_type', 'merchant', 'location',
    'is_foreign', 'is_high_risk_country', 'opening_balance', 'closing_balance', 'account_id',
    'account_type_txn', 'account_type_acct', 'account_number', 'balance', 'created_at_acct',
    'customer_id', 'name', 'email', 'phone', 'address', 'dob', 'created_at_cust', 'is_fraud',
    'fraud_reasons'
]
