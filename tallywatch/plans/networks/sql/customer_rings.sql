WITH RECURSIVE links AS ${customer_links},
reached AS (
    SELECT customer_id, customer_id AS origin FROM ${distinct_customers}
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE origin < other_id
)
SELECT customer_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached
GROUP BY customer_id
