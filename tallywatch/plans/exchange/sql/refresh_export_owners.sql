WITH present AS (
    SELECT
        customer_id,
        nullif(replace(name, chr(10), ', '), '') AS name,
        nullif(replace(email, chr(10), ', '), '') AS email,
        nullif(replace(phone, chr(10), ', '), '') AS phone,
        nullif(replace(address, chr(10), ', '), '') AS address
    FROM ${distinct_customers}
)
SELECT
    file_name, line_no, transaction_id, p.*,
    concat_ws(
        ',',
        CASE WHEN p.name IS DISTINCT FROM r.name THEN 'name' END,
        CASE WHEN p.email IS DISTINCT FROM r.email THEN 'email' END,
        CASE WHEN p.phone IS DISTINCT FROM r.phone THEN 'phone' END,
        CASE WHEN p.address IS DISTINCT FROM r.address THEN 'address' END
    ) AS changed_fields
FROM ${export_records} r
JOIN present p ON p.customer_id = r.customer_id
WHERE changed_fields <> ''
