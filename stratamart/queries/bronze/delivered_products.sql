-- The well-formed lines of all product deliveries, as Bronze rows.
SELECT id AS product_id, fields[2] AS product_name, fields[3] AS category,
    try_cast(fields[4] AS DECIMAL(10, 2)) AS unit_price, TIMESTAMP '2024-02-01 05:30:00' AS ingested_at,
    line_no, from_oldest, from_newest
FROM ${delivered_lines} WHERE source_name = 'products' AND reason IS NULL
