WITH sold AS (
    SELECT region, date_trunc('quarter', txn_date)::DATE AS quarter_start, product_sk, product_id, product_name,
        sum(amount)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_product USING (product_sk) JOIN dim_store USING (store_sk)
    WHERE amount IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, quarter_start, (row_number() OVER (market ORDER BY revenue DESC, product_id, product_sk))::INTEGER AS rank_no,
    product_id, product_name, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM sold WINDOW market AS (PARTITION BY region, quarter_start)
QUALIFY rank_no <= 10
