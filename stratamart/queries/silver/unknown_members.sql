-- The ids that get placeholders, without their new keys.
WITH sales AS ${latest_sales},
unknown(dimension_name, natural_id, sale_date) AS (
    SELECT 'customer', customer_id, sale_date FROM sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'product', product_id, sale_date FROM sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'store', store_id, sale_date FROM sales ANTI JOIN dim_store USING (store_id)
)
SELECT dimension_name, natural_id, count(*) AS sale_count, min(sale_date) AS first_sale_date
FROM unknown WHERE natural_id IS NOT NULL GROUP BY ALL
