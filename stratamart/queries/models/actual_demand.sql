-- What the forecast is judged by.
SELECT store_id, DATE '2023-03-01' + ahead AS forecast_date,
    (SELECT count(*) FROM fact_sales WHERE store_sk = s.store_sk AND txn_date = DATE '2023-03-01' + ahead)
        AS actual_sales,
    (SELECT count(*) FROM fact_sales WHERE store_sk = s.store_sk AND txn_date = DATE '2023-02-22' + ahead % 7)
        AS baseline_sales
FROM (SELECT *, unnest(range(28))::INTEGER AS ahead FROM dim_store) AS s
