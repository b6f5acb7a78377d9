WITH orphans(dimension_name, missing_sk, amount, txn_date) AS (
    SELECT 'customer', customer_sk, amount, txn_date FROM fact_sales ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT 'product', product_sk, amount, txn_date FROM fact_sales ANTI JOIN dim_product USING (product_sk)
    UNION ALL SELECT 'store', store_sk, amount, txn_date FROM fact_sales ANTI JOIN dim_store USING (store_sk)
)
SELECT dimension_name, missing_sk, count(*) AS fact_rows, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM orphans GROUP BY ALL
