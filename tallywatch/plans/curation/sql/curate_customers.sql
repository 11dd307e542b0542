SELECT
    customer_id, name, email, phone, replace(address, chr(10), ', ') AS address,
    ${parse_date:dob} AS dob,
    ${parse_time:created_at} AS created_at
FROM ${distinct_customers}
