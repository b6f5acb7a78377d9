WITH filled(table_name, width, cells, total_amount) AS (
    SELECT 'dim_customer', 9, list_sum([*COLUMNS(*)]), NULL FROM (SELECT count(COLUMNS(*)) FROM dim_customer)
    UNION ALL SELECT 'dim_product', 6, list_sum([*COLUMNS(*)]), NULL FROM (SELECT count(COLUMNS(*)) FROM dim_product)
    UNION ALL SELECT 'dim_store', 4, list_sum([*COLUMNS(*)]), NULL FROM (SELECT count(COLUMNS(*)) FROM dim_store)
    UNION ALL SELECT 'fact_sales', 8, list_sum([*COLUMNS(*)]), (SELECT coalesce(sum(amount), 0) FROM fact_sales)
    FROM (SELECT count(COLUMNS(*)) FROM fact_sales)
)
SELECT table_name, total_rows, active_rows, (total_rows * width - cells)::BIGINT AS null_cells,
    total_amount::DECIMAL(20, 2) AS total_amount
FROM ${star_sizes} JOIN filled USING (table_name)
