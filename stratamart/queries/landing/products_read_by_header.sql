WITH lines AS (
    FROM ${split_lines} JOIN ${deliveries} USING (file_name) WHERE source_name = 'products' AND line_text != ''
), headers AS (
    SELECT file_name, fields AS names,
        list_transform(fields, lambda f: translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS low
    FROM lines WHERE line_no = 1
), layouts AS (
    SELECT *, [list_position(low, n) FOR n IN ['productid', 'productname', 'category', 'unitprice']] AS known
    FROM headers
)
SELECT file_name, line_no,
    CASE WHEN fields[known[1]] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(fields[known[1]] AS BIGINT) END AS product_id,
    fields[known[2]] AS product_name,
    fields[known[3]] AS category,
    CASE WHEN fields[known[4]] SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
        THEN try_cast(try_cast(fields[known[4]] AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS unit_price,
    list_aggregate(list_transform(fields, lambda f, i:
        CASE WHEN NOT list_contains(known, i) THEN coalesce(names[i], '') || '=' || f END
    ), 'string_agg', ';') AS extra_fields
FROM lines JOIN layouts USING (file_name)
WHERE line_no > 1 AND len(fields) = len(names)
