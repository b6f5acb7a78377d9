SELECT grouping(region, category, txn_month)::INTEGER AS rolled_up, region, category, txn_month, count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS txn_month FROM fact_sales)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_store USING (store_sk)
GROUP BY CUBE (region, category, txn_month) HAVING count(*) > 0
