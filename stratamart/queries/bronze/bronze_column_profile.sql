WITH cells AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'raw_stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stores)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'raw_sales', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns SEMI JOIN ${sources} USING (table_name)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (v SIMILAR TO ' *') END AS blank_count,
    CASE WHEN is_text THEN count(*) FILTER (v NOT SIMILAR TO ' *' AND (v LIKE ' %' OR v LIKE '% ')) END AS padded_count,
    CASE WHEN is_text THEN max(length(v))::INTEGER END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
