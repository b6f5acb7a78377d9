WITH days AS (
    SELECT product_id, ingested_at::DATE AS start_date, last(unit_price ORDER BY ingested_at, unit_price) AS unit_price
    FROM raw_products
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
), openings AS (
    FROM days QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY start_date)
)
SELECT product_id, (row_number() OVER w)::INTEGER AS period_no, unit_price, lag(unit_price) OVER w AS previous_price,
    start_date, coalesce(lead(start_date) OVER w - 1, DATE '9999-12-31') AS end_date
FROM openings WINDOW w AS (PARTITION BY product_id ORDER BY start_date)
