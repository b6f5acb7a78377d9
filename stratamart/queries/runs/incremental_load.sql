WITH raw_customers AS ${bronze_customers_load}, raw_products AS ${bronze_products_load},
raw_stores AS ${bronze_stores_load}, raw_sales AS ${bronze_sales_load},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores}
SELECT transaction_id, customer_id, city, start_date AS version_start, product_id, store_id, quantity, amount, txn_date
FROM ${loaded_facts}
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_store USING (store_sk)
