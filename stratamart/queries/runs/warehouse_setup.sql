SELECT layer_name, table_name, column_name, ordinal_position::INTEGER AS column_no,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    total_rows AS row_count
FROM (SELECT 'bronze' AS layer_name, * FROM ${bronze_sizes} UNION ALL SELECT 'silver', * FROM ${star_sizes})
JOIN information_schema.columns USING (table_name)
