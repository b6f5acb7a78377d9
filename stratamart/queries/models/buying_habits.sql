-- What the segments are learned from.
SELECT customer_id, DATE '2024-02-01' - max(txn_date) AS recency_days, count(DISTINCT txn_date) AS purchase_days,
    sum(amount) AS total_spend
FROM ${purchases} GROUP BY customer_id
