WITH people AS (
    SELECT
        customer_id, ${match_name:name} AS person, ${parse_date:dob} AS born,
        ${parse_time:created_at} AS joined
    FROM ${distinct_customers}
)
SELECT
    customer_id,
    first_value(customer_id) OVER (
        PARTITION BY person, born ORDER BY joined NULLS LAST, customer_id
    ) AS survivor_id,
    count(*) OVER (PARTITION BY person, born) AS group_size
FROM people
WHERE person IS NOT NULL AND born IS NOT NULL
QUALIFY group_size > 1
