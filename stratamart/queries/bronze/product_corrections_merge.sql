WITH sent AS (
    FROM ${delivered_products} WHERE from_newest = 1 AND product_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id)
)
SELECT s.product_id, if(o.product_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
    s.product_name, s.category, s.unit_price,
    CASE WHEN change_type = 'UPDATE' THEN concat_ws(',',
        CASE WHEN s.product_name IS DISTINCT FROM o.product_name THEN 'product_name' END,
        CASE WHEN s.category IS DISTINCT FROM o.category THEN 'category' END,
        CASE WHEN s.unit_price IS DISTINCT FROM o.unit_price THEN 'unit_price' END
    ) END AS changed_columns,
    o.unit_price AS old_unit_price
FROM sent AS s LEFT JOIN ${latest_products} AS o ON s.product_id = o.product_id
WHERE changed_columns IS DISTINCT FROM ''
