-- The exact figures that go with the estimated buyers.
WITH sales AS (
    SELECT region, date_trunc('month', txn_date)::DATE AS txn_month
    FROM fact_sales JOIN dim_customer USING (customer_sk) LEFT JOIN dim_store USING (store_sk)
    WHERE txn_date IS NOT NULL
)
SELECT ['region_month', 'region', 'month', 'all'][grouping(region, txn_month) + 1] AS grain, region, txn_month,
    count(*) AS sale_count
FROM sales GROUP BY CUBE (region, txn_month) HAVING sale_count > 0
