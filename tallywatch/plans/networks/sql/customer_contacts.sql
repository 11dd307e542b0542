SELECT * FROM (
    SELECT customer_id, unnest([
        'email ' || ${match_name:email},
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''),
        'address ' || ${match_name:replace(address, chr(10), ', ')}
    ]) AS contact
    FROM ${distinct_customers}
)
WHERE contact IS NOT NULL
