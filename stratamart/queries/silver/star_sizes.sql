-- The size of each table of the star.
SELECT 'dim_customer' AS table_name, count(*) AS total_rows, count(*) FILTER (is_active = 1) AS active_rows,
    count(DISTINCT customer_id) AS distinct_ids, count(*) - count(customer_id) AS null_ids
FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL, count(DISTINCT product_id), count(*) - count(product_id) FROM dim_product
UNION ALL SELECT 'dim_store', count(*), NULL, count(DISTINCT store_id), count(*) - count(store_id) FROM dim_store
UNION ALL SELECT 'fact_sales', count(*), NULL, count(DISTINCT transaction_id), count(*) - count(transaction_id)
FROM fact_sales
