SELECT * FROM ${column_profile:bank_customers}
UNION ALL SELECT * FROM ${column_profile:bank_accounts}
UNION ALL SELECT * FROM ${column_profile:bank_transactions}
