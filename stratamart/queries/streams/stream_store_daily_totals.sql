SELECT store_id, sale_date AS txn_date, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM ${latest_sales}
LEFT JOIN (FROM dim_product QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)) USING (product_id)
WHERE sale_date IS NOT NULL
GROUP BY store_id, sale_date
