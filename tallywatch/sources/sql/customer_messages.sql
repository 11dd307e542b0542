SELECT
    arrived_at, partition_no, msg_offset,
    body ->> 'customer_id' AS customer_id,
    body ->> 'name' AS name,
    body ->> 'email' AS email,
    body ->> 'phone' AS phone,
    body ->> 'address' AS address,
    body ->> 'dob' AS dob,
    body ->> 'created_at' AS created_at
FROM ${message_bodies}
WHERE topic = 'customers_topic'
