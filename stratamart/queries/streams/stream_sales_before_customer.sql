WITH sales AS (
    SELECT transaction_id, customer_id, min(ingested_at)::DATE AS sale_loaded
    FROM raw_sales ANTI JOIN dim_customer USING (customer_id)
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
), records AS (SELECT customer_id, min(ingested_at)::DATE AS customer_loaded FROM raw_customers GROUP BY ALL)
SELECT *, (customer_loaded - sale_loaded)::INTEGER AS wait_days,
    CASE WHEN wait_days IS NULL THEN 'UNRESOLVED' WHEN wait_days <= 7 THEN 'RESOLVED' ELSE 'LATE' END AS status
FROM sales LEFT JOIN records USING (customer_id)
WHERE customer_loaded IS NULL OR customer_loaded > sale_loaded
