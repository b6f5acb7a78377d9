SELECT sales_sk, transaction_id, if(found = '', 'gold', 'quarantine') AS destination, nullif(found, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        if(amount > 0, NULL, 'amount'),
        if(txn_date BETWEEN '2020-01-01' AND '2024-02-01', NULL, 'date'),
        if(customer_sk IN (SELECT customer_sk FROM dim_customer), NULL, 'customer'),
        if(product_sk IN (SELECT product_sk FROM dim_product), NULL, 'product'),
        if(store_sk IN (SELECT store_sk FROM dim_store), NULL, 'store')
    ) AS found
    FROM fact_sales
)
