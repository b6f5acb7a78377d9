-- The rows of all four Bronze tables in one shape.
SELECT 'raw_customers' AS table_name, customer_id AS id, ingested_at,
    [customer_name, email, city, address, last_updated] AS content
FROM raw_customers
UNION ALL SELECT 'raw_products', product_id, ingested_at, [product_name, category, unit_price::VARCHAR] FROM raw_products
UNION ALL SELECT 'raw_stores', store_id, ingested_at, [store_name, region] FROM raw_stores
UNION ALL SELECT 'raw_sales', transaction_id, ingested_at,
    [customer_id::VARCHAR, product_id::VARCHAR, store_id::VARCHAR, quantity::VARCHAR, txn_date]
FROM raw_sales
