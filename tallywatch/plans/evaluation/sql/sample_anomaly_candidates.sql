SELECT transaction_id, md5('42:pick:' || transaction_id) AS draw, account_id, amount
FROM ${distinct_transactions}
QUALIFY row_number() OVER (ORDER BY draw, transaction_id) <= count(*) OVER () // 20
