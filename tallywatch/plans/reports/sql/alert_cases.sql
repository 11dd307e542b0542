WITH marked AS (
    SELECT
        *, coalesce(event_time > lag(event_time) OVER bookings + INTERVAL 24 HOURS, true) AS opens
    FROM ${scored_transactions}
    WHERE is_flagged
    WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER bookings AS case_no
    FROM marked
    WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
)
SELECT
    first(transaction_id ORDER BY event_time, transaction_id) AS case_id, account_id,
    min(event_time) AS opened_at, max(event_time) AS closed_at, count(*) AS alerts,
    sum(cents)::DOUBLE AS total_amount,
    array_to_string(list_where(${rule_names}, [
        bool_or(flags[1]), bool_or(flags[2]), bool_or(flags[3]), bool_or(flags[4]),
        bool_or(flags[5]), bool_or(flags[6])
    ]), '+') AS rule_names
FROM numbered
GROUP BY account_id, case_no
