WITH raw_customers AS (FROM ${delivered_customers} WHERE from_oldest = 1),
raw_products AS (FROM ${delivered_products} WHERE from_oldest = 1),
raw_stores AS (FROM ${delivered_stores} WHERE from_oldest = 1),
raw_sales AS (FROM ${delivered_sales} WHERE from_oldest = 1),
dim_product AS (FROM dim_product WHERE false),
dim_store AS (FROM dim_store WHERE false)
SELECT transaction_id, c.customer_id, customer_name, email, p.product_id, product_name, s.store_id, region, quantity,
    try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS amount, sale_date AS txn_date
FROM ${latest_sales} AS sales
LEFT JOIN ${cleaned_customers} AS c ON c.customer_id = sales.customer_id AND from_latest = 1
LEFT JOIN ${loaded_products} AS p ON p.product_id = sales.product_id
LEFT JOIN ${loaded_stores} AS s ON s.store_id = sales.store_id
