-- The plausible facts of known customers.
FROM fact_sales JOIN dim_customer USING (customer_sk)
WHERE amount > 0 AND txn_date BETWEEN '2020-01-01' AND '2024-02-01'
