SELECT transaction_id, customer_id, product_id, store_id, quantity, txn_date, file_ts
FROM ${delivered_sales}
WHERE transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY file_ts, customer_id DESC, product_id DESC, store_id DESC, quantity DESC, txn_date DESC
)
