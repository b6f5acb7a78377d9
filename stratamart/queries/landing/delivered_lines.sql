-- The data lines of all deliveries, with the reason why a line is not well-formed.
SELECT * EXCLUDE (first_bad),
    try_cast(fields[1] AS BIGINT) AS id,
    CASE WHEN len(fields) = len(types) THEN first_bad END AS field_no,
    CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) != len(types) THEN 'field_count'
        WHEN first_bad IS NOT NULL THEN 'bad_number'
    END AS reason
FROM (
    SELECT *, list_position(list_transform(fields, lambda f, i: f IS NOT NULL AND NOT CASE types[i]
        WHEN 'bigint' THEN regexp_full_match(f, ' *[+-]?[0-9]+ *') AND try_cast(f AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(f, ' *[+-]?[0-9]+ *') AND try_cast(f AS INTEGER) IS NOT NULL
        WHEN 'price' THEN regexp_full_match(f, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            AND try_cast(try_cast(f AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) IS NOT NULL
        ELSE true
    END), true) AS first_bad
    FROM ${split_lines} JOIN ${deliveries} USING (file_name)
    WHERE line_no > 1 AND line_text != ''
)
