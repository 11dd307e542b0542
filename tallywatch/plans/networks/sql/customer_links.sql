WITH contacts AS ${customer_contacts}
SELECT DISTINCT a.customer_id, b.customer_id AS other_id
FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id
