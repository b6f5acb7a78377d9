WITH sent AS (
    FROM ${delivered_sales} WHERE from_newest = 1 AND transaction_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY transaction_id)
)
SELECT s.transaction_id, if(o.transaction_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
    s.customer_id, s.product_id, s.store_id, s.quantity, s.txn_date,
    CASE WHEN change_type = 'UPDATE' THEN concat_ws(',',
        CASE WHEN s.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
        CASE WHEN s.product_id IS DISTINCT FROM o.product_id THEN 'product_id' END,
        CASE WHEN s.store_id IS DISTINCT FROM o.store_id THEN 'store_id' END,
        CASE WHEN s.quantity IS DISTINCT FROM o.quantity THEN 'quantity' END,
        CASE WHEN s.txn_date IS DISTINCT FROM o.txn_date THEN 'txn_date' END
    ) END AS changed_columns,
    o.quantity AS old_quantity
FROM sent AS s LEFT JOIN ${latest_sales} AS o ON s.transaction_id = o.transaction_id
WHERE changed_columns IS DISTINCT FROM ''
