WITH raw_customers AS ${bronze_customers_load}, raw_products AS ${bronze_products_load},
raw_stores AS ${bronze_stores_load}, raw_sales AS ${bronze_sales_load},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores},
fact_sales AS ${loaded_facts},
tasks(task_no, task_name, failed_checks, layer_rows) AS (
    SELECT 1, 'archival', count(*), NULL FROM ${landing_gate} WHERE status = 'FAIL'
    UNION ALL SELECT 2, 'bronze', NULL, sum(total_rows) FROM ${bronze_sizes}
    UNION ALL SELECT 3, 'bronze_gate', count(*), NULL FROM ${bronze_gate} WHERE status = 'FAIL'
    UNION ALL SELECT 4, 'silver', NULL, sum(total_rows) FROM ${star_sizes}
    UNION ALL SELECT 5, 'silver_gate', count(*), NULL FROM ${silver_gate} WHERE status = 'FAIL'
    UNION ALL SELECT 6, 'gold', NULL, sum(total_rows) FROM ${star_sizes}
    UNION ALL SELECT 7, 'gold_gate', count(*), NULL FROM ${gold_gate} WHERE status = 'FAIL'
)
SELECT task_no, task_name,
    (SELECT 1 + count(*) FROM tasks WHERE task_no < t.task_no AND failed_checks > 0)::INTEGER AS attempt_no,
    failed_checks, layer_rows::BIGINT AS layer_rows, if(failed_checks > 0, 'FAIL', 'OK') AS status
FROM tasks AS t
