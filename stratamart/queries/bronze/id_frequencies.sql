-- The exact counts that the hot ids estimate.
SELECT column_name, natural_id, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY column_name) AS total_rows
FROM raw_sales UNPIVOT (natural_id FOR column_name IN (customer_id, product_id, store_id))
GROUP BY column_name, natural_id
