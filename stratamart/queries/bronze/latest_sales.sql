-- Each transaction's latest row. Nulls sort last.
FROM ${dated_sales}
WHERE transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, customer_id DESC, product_id DESC, store_id DESC, quantity DESC, txn_date DESC
)
