-- Five ranks per customer, or as many as there are products left to suggest.
WITH owned AS (
    SELECT DISTINCT customer_id, product_id FROM ${purchases} JOIN dim_product USING (product_sk)
    WHERE txn_date < '2023-01-01' AND customer_name IS DISTINCT FROM 'Walk-in Customer'
)
SELECT customer_id, unnest(generate_series(1, least(5, (SELECT count(DISTINCT product_id) FROM owned) - count(*))))
    AS rank_no
FROM owned GROUP BY customer_id
