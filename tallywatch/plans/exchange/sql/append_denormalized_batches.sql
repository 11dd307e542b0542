WITH transactions AS ${distinct_transactions},
accounts AS ${distinct_accounts},
customers AS ${distinct_customers}
SELECT
    ${month_label:timestamp} AS batch_id,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(${cents:amount}), 0)::DOUBLE AS total_amount
FROM ${denormalized_rows}
GROUP BY batch_id
