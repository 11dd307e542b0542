WITH line_up AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY arrived_at NULLS FIRST, partition_no, msg_offset
    ) AS place
    FROM (FROM ${distinct_customers} UNION ALL BY NAME FROM ${customer_messages})
    WHERE customer_id IS NOT NULL
),
states AS (
    SELECT customer_id, place, arrived_at, [
        last_value(name IGNORE NULLS) OVER so_far, last_value(email IGNORE NULLS) OVER so_far,
        last_value(phone IGNORE NULLS) OVER so_far, last_value(address IGNORE NULLS) OVER so_far
    ] AS details
    FROM line_up
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY place)
),
changes AS (
    FROM states
    QUALIFY place = 1
        OR details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY place)
)
SELECT
    customer_id, (row_number() OVER versions)::INTEGER AS version_no,
    details[1] AS name, details[2] AS email, details[3] AS phone, details[4] AS address,
    arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to,
    lead(place) OVER versions IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY place)
