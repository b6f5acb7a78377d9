-- The customer dimension after the null-safe load. The new keys are one of many possible choices.
WITH sent AS (FROM ${cleaned_customers} WHERE from_latest = 1),
met AS (
    SELECT customer_sk, s.*, start_date, end_date,
        start_date < '2024-02-01' AND (d.city IS DISTINCT FROM s.city OR d.address IS DISTINCT FROM s.address) AS expires
    FROM dim_customer AS d JOIN sent AS s ON d.customer_id = s.customer_id AND is_active = 1
)
FROM dim_customer ANTI JOIN met USING (customer_sk)
UNION ALL
SELECT * REPLACE (DATE '2024-01-31' AS end_date, 0 AS is_active)
FROM dim_customer SEMI JOIN (FROM met WHERE expires) USING (customer_sk)
UNION ALL
SELECT customer_sk, customer_id, customer_name, email, city, address, start_date, end_date, 1 FROM met WHERE NOT expires
UNION ALL
SELECT 1_000_000_000_000_000 + row_number() OVER (ORDER BY customer_id), customer_id, customer_name, email, city, address,
    DATE '2024-02-01', DATE '9999-12-31', 1
FROM sent ANTI JOIN (FROM met WHERE NOT expires) USING (customer_id)
