WITH earlier AS (SELECT table_name, total_rows AS earlier_rows FROM ${star_sizes}),
dim_customer AS ${loaded_customers},
dim_product AS ${loaded_products},
dim_store AS ${loaded_stores},
fact_sales AS ${loaded_facts}
SELECT table_name, total_rows, total_rows - earlier_rows AS added_rows, active_rows AS active_records,
    unresolved_rows, total_amount
FROM ${star_sizes} JOIN earlier USING (table_name) LEFT JOIN (
    SELECT 'fact_sales' AS table_name, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
        count(*) FILTER (customer_sk IS NULL OR product_sk IS NULL OR store_sk IS NULL) AS unresolved_rows
    FROM fact_sales
) USING (table_name)
