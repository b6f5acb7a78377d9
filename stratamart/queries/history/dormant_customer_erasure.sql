WITH dormant AS (
    SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING max(start_date) < '2023-02-01'
    EXCEPT SELECT customer_id FROM raw_sales
    EXCEPT SELECT customer_id FROM fact_sales JOIN dim_customer USING (customer_sk)
    WHERE txn_date IS NULL OR txn_date >= '2023-02-01'
), stored AS (
    SELECT 'bronze' AS layer_name, * FROM raw_customers
    UNION ALL BY NAME SELECT unnest(['silver', 'gold']) AS layer_name, * FROM dim_customer
)
SELECT layer_name, customer_sk, customer_id, if(is_dormant, NULL, customer_name) AS customer_name,
    if(is_dormant, NULL, email) AS email, city, if(is_dormant, NULL, address) AS address, is_dormant IS TRUE AS erased
FROM stored LEFT JOIN (SELECT *, true AS is_dormant FROM dormant) USING (customer_id)
