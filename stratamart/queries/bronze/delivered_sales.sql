-- The well-formed lines of all sales deliveries, as Bronze rows.
SELECT id AS transaction_id, try_cast(fields[2] AS BIGINT) AS customer_id, try_cast(fields[3] AS BIGINT) AS product_id,
    try_cast(fields[4] AS BIGINT) AS store_id, try_cast(fields[5] AS INTEGER) AS quantity, fields[6] AS txn_date,
    TIMESTAMP '2024-02-01 05:30:00' AS ingested_at, from_oldest, from_newest, file_name, file_ts, line_no
FROM ${delivered_lines} WHERE source_name = 'sales' AND reason IS NULL
