WITH keyed AS (
    SELECT transaction_id, quantity, sale_date,
        (SELECT max(customer_sk) FROM dim_customer WHERE customer_id = s.customer_id AND is_active = 1) AS customer_sk,
        (SELECT max(product_sk) FROM dim_product WHERE product_id = s.product_id) AS product_sk,
        (SELECT max(store_sk) FROM dim_store WHERE store_id = s.store_id) AS store_sk
    FROM ${latest_sales} AS s
)
SELECT transaction_id, customer_sk, product_sk, store_sk, quantity,
    try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS amount, sale_date AS txn_date
FROM keyed LEFT JOIN dim_product USING (product_sk)
