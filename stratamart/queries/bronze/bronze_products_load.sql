FROM raw_products
UNION ALL
SELECT product_id, product_name, category, unit_price, ingested_at
FROM ${delivered_products} ANTI JOIN raw_products USING (product_id)
WHERE from_newest = 1
