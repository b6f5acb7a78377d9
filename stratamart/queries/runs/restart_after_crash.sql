WITH raw_customers AS ${bronze_customers_load}, raw_products AS ${bronze_products_load},
raw_stores AS ${bronze_stores_load}, raw_sales AS ${bronze_sales_load},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores},
fact_sales AS ${loaded_facts}
SELECT layer_name, table_name, total_rows AS row_count, distinct_ids, null_ids, active_rows
FROM (
    SELECT 'bronze' AS layer_name, * FROM ${bronze_sizes}
    UNION ALL SELECT unnest(['silver', 'gold']), * FROM ${star_sizes}
)
