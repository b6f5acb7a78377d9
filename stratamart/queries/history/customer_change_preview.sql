WITH sent AS (FROM ${cleaned_customers} WHERE from_latest = 1)
SELECT ids.customer_id,
    CASE
        WHEN n.customer_id IS NULL THEN 'ABSENT'
        WHEN ids.customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'NEW'
        WHEN o.customer_id IS NULL THEN 'REOPENED'
        WHEN o.city != n.city OR o.address != n.address THEN 'CHANGED'
        WHEN (o.city IS NULL) != (n.city IS NULL) OR (o.address IS NULL) != (n.address IS NULL) THEN 'NULL_CHANGE'
        WHEN o.customer_name IS DISTINCT FROM n.customer_name OR o.email IS DISTINCT FROM n.email THEN 'DETAILS_ONLY'
        ELSE 'UNCHANGED'
    END AS change_type,
    o.city AS old_city, n.city AS new_city
FROM (SELECT customer_id FROM sent UNION SELECT customer_id FROM dim_customer) AS ids
LEFT JOIN sent AS n ON n.customer_id = ids.customer_id
LEFT JOIN ${active_versions} AS o ON o.customer_id = ids.customer_id
