WITH listed AS (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
judged AS (
    SELECT *, is_active = 1 AND customer_id NOT IN (FROM listed) AND EXISTS (FROM listed) AS retired FROM dim_customer
)
SELECT customer_sk, customer_id, start_date, if(retired, greatest(start_date, DATE '2024-01-31'), end_date) AS end_date,
    if(retired, 0, is_active) AS is_active, retired,
    (SELECT count(*) FROM fact_sales WHERE customer_sk = judged.customer_sk) AS fact_rows
FROM judged
