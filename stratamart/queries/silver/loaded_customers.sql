-- The customer dimension after the load. The new keys are one of many possible choices.
WITH sent AS (FROM ${cleaned_customers} WHERE from_latest = 1),
judged AS (
    SELECT d.*, is_active = 1 AND (d.city != s.city OR d.address != s.address) AS expires
    FROM dim_customer AS d LEFT JOIN sent AS s USING (customer_id)
), stored AS (
    SELECT * EXCLUDE (expires)
        REPLACE (if(expires, DATE '2024-01-31', end_date) AS end_date, if(expires, 0, is_active) AS is_active)
    FROM judged
)
FROM stored
UNION ALL
SELECT 1_000_000_000_000_000 + row_number() OVER (ORDER BY customer_id), customer_id, customer_name, email, city, address,
    DATE '2024-02-01', DATE '9999-12-31', 1
FROM sent ANTI JOIN (FROM stored WHERE is_active = 1) USING (customer_id)
