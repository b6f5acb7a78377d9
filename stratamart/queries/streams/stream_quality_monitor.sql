WITH judged AS (
    SELECT ingested_at::DATE AS load_day,
        transaction_id IS NULL AS no_id,
        (quantity > 0) IS NOT true AS bad_quantity,
        (store_id IN (SELECT store_id FROM dim_store)) IS NOT true AS unknown_store,
        (sale_date BETWEEN '2020-01-01' AND load_day) IS NOT true AS bad_date
    FROM ${dated_sales} WHERE ingested_at IS NOT NULL
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (no_id) AS null_ids,
    count(*) FILTER (bad_quantity) AS bad_quantities, count(*) FILTER (unknown_store) AS unknown_stores,
    count(*) FILTER (bad_date) AS bad_dates,
    count(*) FILTER (no_id OR bad_quantity OR unknown_store OR bad_date) AS bad_rows
FROM (SELECT *, load_day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM judged)
GROUP BY window_start
