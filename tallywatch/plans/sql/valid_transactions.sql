SELECT DISTINCT * FROM ${valid_rows:bank_transactions}
