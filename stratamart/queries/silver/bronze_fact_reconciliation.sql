WITH facts AS (
    SELECT transaction_id, quantity, txn_date, customer_id, product_id, store_id
    FROM fact_sales
    LEFT JOIN dim_customer USING (customer_sk)
    LEFT JOIN dim_product USING (product_sk)
    LEFT JOIN dim_store USING (store_sk)
)
SELECT date_trunc('month', coalesce(f.txn_date, sale_date))::DATE AS txn_month,
    CASE
        WHEN f.transaction_id IS NULL THEN 'only_bronze'
        WHEN b.transaction_id IS NULL THEN 'only_fact'
        WHEN b.quantity IS DISTINCT FROM f.quantity THEN 'quantity_differs'
        WHEN sale_date IS DISTINCT FROM f.txn_date THEN 'date_differs'
        WHEN b.customer_id IS DISTINCT FROM f.customer_id OR b.product_id IS DISTINCT FROM f.product_id
            OR b.store_id IS DISTINCT FROM f.store_id THEN 'ids_differ'
        ELSE 'equal'
    END AS verdict,
    count(*) AS transaction_count,
    coalesce(sum(b.quantity), 0)::BIGINT AS bronze_quantity, coalesce(sum(f.quantity), 0)::BIGINT AS fact_quantity
FROM ${latest_sales} AS b FULL JOIN facts AS f ON b.transaction_id = f.transaction_id
GROUP BY ALL
