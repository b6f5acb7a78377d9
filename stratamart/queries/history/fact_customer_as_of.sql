SELECT sales_sk, txn_date, own.customer_id, v.customer_sk AS as_of_sk, v.city AS as_of_city,
    coalesce(v.customer_sk != f.customer_sk, false) AS key_differs
FROM fact_sales AS f
LEFT JOIN dim_customer AS own ON own.customer_sk = f.customer_sk
LEFT JOIN dim_customer AS v ON v.customer_id = own.customer_id AND txn_date BETWEEN v.start_date AND v.end_date
QUALIFY 1 = row_number() OVER (PARTITION BY sales_sk ORDER BY v.start_date DESC, v.customer_sk DESC)
