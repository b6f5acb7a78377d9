-- Every row of the star under its key, as one comparable value.
SELECT 'dim_customer' AS table_name, customer_sk AS sk, to_json(dim_customer) AS content FROM dim_customer
UNION ALL SELECT 'dim_product', product_sk, to_json(dim_product) FROM dim_product
UNION ALL SELECT 'dim_store', store_sk, to_json(dim_store) FROM dim_store
UNION ALL SELECT 'fact_sales', sales_sk, to_json(fact_sales) FROM fact_sales
