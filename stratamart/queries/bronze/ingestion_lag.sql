WITH firsts AS (
    SELECT store_id, (ingested_at::DATE - sale_date)::INTEGER AS days
    FROM ${dated_sales}
    WHERE transaction_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at, customer_id NULLS FIRST, product_id NULLS FIRST, store_id NULLS FIRST,
            quantity NULLS FIRST, txn_date NULLS FIRST
    )
)
SELECT store_id, count(*) AS transaction_count,
    count(*) FILTER (days > 1) AS late_count, count(*) FILTER (days < 0) AS early_count,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(days) AS max_lag
FROM firsts WHERE days IS NOT NULL GROUP BY store_id
