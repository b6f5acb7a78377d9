WITH repeated AS (
    SELECT source_name, table_name, id, count(*) AS line_count, min(line_no) AS first_line_no,
        count(DISTINCT list_transform(fields, lambda f, i:
            if(types[i] = 'text', f, try_cast(f AS DECIMAL(38, 2))::VARCHAR))) AS variant_count
    FROM ${delivered_lines}
    WHERE from_newest = 1 AND reason IS NULL AND id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT source_name, id AS natural_id, line_count, variant_count, first_line_no, coalesce(n, 0) AS stored_rows,
    stored_rows > 0 AND source_name IN ('customers', 'stores') AS ambiguous
FROM repeated LEFT JOIN (SELECT table_name, id, count(*) AS n FROM ${bronze_rows} GROUP BY ALL) USING (table_name, id)
