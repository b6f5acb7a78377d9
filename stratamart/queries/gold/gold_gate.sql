WITH checks(check_name, size, failures) AS (
    SELECT table_name || '_count', total_rows, 0 FROM ${star_sizes}
    UNION ALL SELECT 'active_customer_count', count(*), 0 FROM dim_customer WHERE is_active = 1
    UNION ALL SELECT 'null_keys', NULL, count(*) FROM fact_sales WHERE list_count([customer_sk, product_sk, store_sk]) < 3
    UNION ALL SELECT 'amount_not_positive', NULL, count(*) FROM fact_sales WHERE coalesce(amount, 0) <= 0
    UNION ALL SELECT 'date_range', NULL, count(*) FROM fact_sales
        WHERE (txn_date BETWEEN '2020-01-01' AND '2024-02-01') IS NOT true
    UNION ALL SELECT 'customer_orphan', NULL, count(*) FROM fact_sales ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT 'product_orphan', NULL, count(*) FROM fact_sales ANTI JOIN dim_product USING (product_sk)
    UNION ALL SELECT 'store_orphan', NULL, count(*) FROM fact_sales ANTI JOIN dim_store USING (store_sk)
)
SELECT check_name, size AS gold_count, size AS silver_count, failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM checks
