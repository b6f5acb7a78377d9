WITH fact_sales AS ${appended_facts},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores},
offered AS (
    SELECT f.*,
        (SELECT max(customer_sk) FROM dim_customer WHERE customer_id = s.customer_id AND is_active = 1) AS customer,
        (SELECT max(product_sk) FROM dim_product WHERE product_id = s.product_id) AS product,
        (SELECT max(store_sk) FROM dim_store WHERE store_id = s.store_id) AS store
    FROM fact_sales AS f JOIN ${latest_sales} AS s USING (transaction_id)
)
SELECT transaction_id, customer_id, product_id, store_id, quantity, txn_date,
    coalesce(amount, if(o.product_sk IS NULL, try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)), NULL))
        AS amount
FROM offered AS o
LEFT JOIN dim_customer AS c ON c.customer_sk = coalesce(o.customer_sk, customer)
LEFT JOIN dim_product AS p ON p.product_sk = coalesce(o.product_sk, product)
LEFT JOIN dim_store AS s ON s.store_sk = coalesce(o.store_sk, store)
WHERE (o.customer_sk IS NULL AND customer IS NOT NULL)
    OR (o.product_sk IS NULL AND product IS NOT NULL)
    OR (o.store_sk IS NULL AND store IS NOT NULL)
