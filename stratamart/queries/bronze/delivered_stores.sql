-- The well-formed lines of all store deliveries, as Bronze rows.
SELECT id AS store_id, fields[2] AS store_name, fields[3] AS region, TIMESTAMP '2024-02-01 05:30:00' AS ingested_at,
    from_oldest, from_newest
FROM ${delivered_lines} WHERE source_name = 'stores' AND reason IS NULL
