SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT customer_id, (DATE '2024-02-01' - max(txn_date))::INTEGER AS recency_days,
        count(DISTINCT txn_date) AS purchase_days, sum(amount)::DECIMAL(20, 2) AS total_spend
    FROM ${purchases} GROUP BY customer_id
)
