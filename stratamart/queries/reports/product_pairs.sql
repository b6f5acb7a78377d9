WITH baskets AS (
    SELECT DISTINCT (customer_id, store_sk, txn_date) AS visit, product_id
    FROM fact_sales JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
    WHERE quantity > 0 AND store_sk IS NOT NULL AND txn_date IS NOT NULL
        AND customer_name IS DISTINCT FROM 'Walk-in Customer'
), counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM baskets)
SELECT *, pair_visits::DOUBLE * (SELECT count(DISTINCT visit) FROM baskets) / (visits_a::DOUBLE * visits_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_visits,
        a.visits AS visits_a, b.visits AS visits_b
    FROM counted AS a JOIN counted AS b ON a.visit = b.visit AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
