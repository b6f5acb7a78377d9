-- Each store's latest row. Nulls sort last.
FROM raw_stores WHERE store_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY store_id ORDER BY ingested_at DESC, store_name DESC, region DESC)
