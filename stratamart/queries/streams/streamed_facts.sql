-- The facts that a stream of all Bronze sales gives, without their keys.
WITH fact_sales AS (FROM fact_sales WHERE false)
SELECT * EXCLUDE (sales_sk) FROM ${loaded_facts}
