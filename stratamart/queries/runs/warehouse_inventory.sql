WITH stored AS ${star_sizes}, sizes AS (
    SELECT unnest(['setup', 'published', 'loaded']) AS stage_name, 'bronze' AS layer_name, table_name, total_rows
    FROM ${bronze_sizes}
    UNION ALL SELECT unnest(['setup', 'published']), 'silver', table_name, total_rows FROM stored
    UNION ALL SELECT 'loaded', 'silver', table_name, total_rows FROM ${silver_layer_run}
    UNION ALL SELECT 'setup', 'gold', NULL, NULL
    UNION ALL SELECT unnest(['published', 'loaded']), 'gold', table_name, total_rows FROM stored
)
SELECT stage_name, layer_name, table_name, column_count, total_rows AS row_count
FROM sizes
LEFT JOIN (SELECT table_name, count(*)::INTEGER AS column_count FROM information_schema.columns GROUP BY ALL)
    USING (table_name)
