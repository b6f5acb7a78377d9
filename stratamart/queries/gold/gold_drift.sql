WITH gold AS ${star_rows},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores},
fact_sales AS ${loaded_facts},
compared AS (
    SELECT table_name, sk, gold.content AS published, silver.content AS loaded
    FROM gold FULL JOIN ${star_rows} AS silver USING (table_name, sk)
)
SELECT table_name,
    count(sk) FILTER (published = loaded) AS current_rows, count(sk) FILTER (published != loaded) AS stale_rows,
    count(sk) FILTER (loaded IS NULL) AS withdrawn_rows, count(sk) FILTER (published IS NULL) AS unpublished_rows
FROM ${star_sizes} LEFT JOIN compared USING (table_name) GROUP BY ALL
