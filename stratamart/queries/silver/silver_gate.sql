WITH active AS (FROM dim_customer WHERE is_active = 1), expired AS (FROM dim_customer WHERE is_active = 0),
checks(check_name, failures) AS (
    SELECT 'customer_sk_null', count(*) FROM dim_customer WHERE customer_sk IS NULL
    UNION ALL SELECT 'product_sk_null', count(*) FROM dim_product WHERE product_sk IS NULL
    UNION ALL SELECT 'store_sk_null', count(*) FROM dim_store WHERE store_sk IS NULL
    UNION ALL SELECT 'customer_sk_duplicate', count(customer_sk)
        FROM (SELECT customer_sk FROM dim_customer GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'product_sk_duplicate', count(product_sk)
        FROM (SELECT product_sk FROM dim_product GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'store_sk_duplicate', count(store_sk)
        FROM (SELECT store_sk FROM dim_store GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'customer_columns_null', count(*) FROM dim_customer
        WHERE customer_id || customer_name || email || city || address || start_date || end_date || is_active IS NULL
    UNION ALL SELECT 'product_columns_null', count(*) FROM dim_product
        WHERE product_id || product_name || category || unit_price IS NULL
    UNION ALL SELECT 'store_columns_null', count(*) FROM dim_store WHERE store_id || store_name || region IS NULL
    UNION ALL SELECT 'customer_orphan', count(customer_sk) FROM fact_sales ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT 'product_orphan', count(product_sk) FROM fact_sales ANTI JOIN dim_product USING (product_sk)
    UNION ALL SELECT 'store_orphan', count(store_sk) FROM fact_sales ANTI JOIN dim_store USING (store_sk)
    UNION ALL SELECT 'several_active', count(*) FROM (SELECT customer_id FROM active GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'date_continuity', count(*) FROM expired JOIN active USING (customer_id)
        WHERE expired.end_date != active.start_date - 1
    UNION ALL SELECT 'expired_without_active', count(*) FROM expired ANTI JOIN active USING (customer_id)
    UNION ALL SELECT 'amount_mismatch', count(amount) FROM ${amount_mismatches}
    UNION ALL SELECT 'amount_not_positive', count(*) FROM fact_sales WHERE coalesce(amount, 0) <= 0
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM checks
