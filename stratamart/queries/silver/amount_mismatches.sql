SELECT sales_sk, transaction_id, product_id,
    CASE WHEN amount IS NULL THEN 'missing' WHEN amount > expected_amount THEN 'too_high' ELSE 'too_low' END AS problem,
    amount, expected_amount, (amount - expected_amount)::DECIMAL(20, 2) AS difference
FROM (
    SELECT *, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(20, 2) AS expected_amount
    FROM fact_sales JOIN dim_product USING (product_sk)
)
WHERE expected_amount IS NOT NULL AND (amount IS NULL OR abs(difference) > 0.01)
