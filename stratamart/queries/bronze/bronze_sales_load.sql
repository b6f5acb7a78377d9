FROM raw_sales
UNION ALL
SELECT transaction_id, customer_id, product_id, store_id, quantity, txn_date, ingested_at
FROM ${delivered_sales} ANTI JOIN raw_sales USING (transaction_id)
WHERE from_newest = 1
