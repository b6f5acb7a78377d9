SELECT transaction_id, sales_sk, false AS is_new FROM fact_sales
UNION ALL
SELECT transaction_id,
    (SELECT coalesce(max(sales_sk), 0) FROM fact_sales) + row_number() OVER (ORDER BY transaction_id), true
FROM (SELECT transaction_id FROM raw_sales EXCEPT SELECT transaction_id FROM fact_sales)
WHERE transaction_id IS NOT NULL
