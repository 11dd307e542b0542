WITH valid AS (SELECT *, date_trunc('month', event_time)::DATE AS month FROM ${valid_transactions}),
months AS (
    SELECT account_id, unnest(
        generate_series(min(month), (SELECT max(month) FROM valid), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM valid
    GROUP BY account_id
)
SELECT
    m.account_id, month_start,
    count(*) FILTER (month = month_start) AS transactions,
    coalesce(sum(cents) FILTER (month = month_start AND is_inflow), 0)::DOUBLE AS money_in,
    coalesce(sum(cents) FILTER (month = month_start AND NOT is_inflow), 0)::DOUBLE AS money_out,
    last(closing_balance ORDER BY event_time, transaction_id)
        FILTER (NOT isnan(closing_balance)) AS end_balance
FROM months m
JOIN valid v ON v.account_id = m.account_id AND month <= month_start
GROUP BY m.account_id, month_start
