SELECT sales_sk, transaction_id, txn_date, date_trunc('month', txn_date)::DATE AS txn_month,
    customer_id, customer_name, city, current_city, product_name, category, store_name, region, quantity, amount
FROM fact_sales
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN (SELECT customer_id, city AS current_city FROM ${active_versions}) USING (customer_id)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_store USING (store_sk)
