WITH days AS (
    SELECT store_id, txn_date, count(*) AS sale_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_store USING (store_sk) WHERE txn_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    sum(e.revenue) FILTER (d.txn_date - e.txn_date <= 6)::DECIMAL(20, 2) AS revenue_7d,
    sum(e.revenue) FILTER (year(d.txn_date) = year(e.txn_date))::DECIMAL(20, 2) AS revenue_ytd,
    max(e.revenue) FILTER (d.txn_date - e.txn_date = 364) AS revenue_year_ago
FROM days AS d JOIN days AS e ON d.store_id = e.store_id AND e.txn_date <= d.txn_date
GROUP BY ALL
