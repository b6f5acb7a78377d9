-- The product dimension after the load. The new keys are one of many possible choices.
WITH sent AS ${latest_products}
FROM dim_product ANTI JOIN sent USING (product_id)
UNION ALL
SELECT coalesce(product_sk, 1_000_000_000_000_000 + row_number() OVER (ORDER BY product_id)), product_id,
    trim(sent.product_name, ' '), trim(sent.category, ' '), sent.unit_price, DATE '2024-02-01'
FROM sent LEFT JOIN dim_product USING (product_id)
