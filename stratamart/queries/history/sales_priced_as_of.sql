WITH quotes AS (
    SELECT product_id, unit_price, ingested_at AS quoted_at
    FROM raw_products WHERE unit_price IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT transaction_id, product_id, quantity, sale_date AS txn_date,
    last(unit_price ORDER BY quoted_at, unit_price) FILTER (quoted_at::DATE <= sale_date) AS as_of_price,
    last(unit_price ORDER BY quoted_at, unit_price) AS current_price,
    (quantity * (current_price - as_of_price)::DECIMAL(24, 2))::DECIMAL(20, 2) AS restatement
FROM ${latest_sales} LEFT JOIN quotes USING (product_id)
GROUP BY transaction_id, product_id, quantity, sale_date
