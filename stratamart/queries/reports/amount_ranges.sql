-- The exact figures that go with the estimated quantiles.
SELECT category, count(*) AS sale_count, min(amount) AS min_amount, max(amount) AS max_amount
FROM fact_sales LEFT JOIN dim_product USING (product_sk) WHERE amount IS NOT NULL GROUP BY category
