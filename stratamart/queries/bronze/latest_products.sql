-- Each product's latest row. Nulls sort last.
FROM raw_products WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY ingested_at DESC, product_name DESC, category DESC, unit_price DESC
)
