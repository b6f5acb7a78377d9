-- The well-formed lines of all customer deliveries, as Bronze rows.
SELECT id AS customer_id, fields[2] AS customer_name, fields[3] AS email, fields[4] AS city, fields[5] AS address,
    fields[6] AS last_updated, TIMESTAMP '2024-02-01 05:30:00' AS ingested_at, from_oldest, from_newest
FROM ${delivered_lines} WHERE source_name = 'customers' AND reason IS NULL
