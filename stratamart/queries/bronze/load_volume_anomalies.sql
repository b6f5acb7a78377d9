WITH loads AS (
    SELECT store_id, ingested_at::DATE AS load_date, count(*) AS n
    FROM raw_sales WHERE store_id IS NOT NULL AND ingested_at IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT store_id,
        unnest(generate_series(min(load_date), (SELECT max(load_date) FROM loads), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY store_id
), days AS (
    SELECT store_id, load_date, coalesce(n, 0) AS row_count FROM calendar LEFT JOIN loads USING (store_id, load_date)
), baselines AS (
    SELECT store_id, later AS load_date, median(row_count)::BIGINT AS usual_count
    FROM (SELECT *, load_date + unnest([7, 14, 21, 28, 35]) AS later FROM days)
    GROUP BY store_id, later HAVING count(*) = 5
)
SELECT *,
    CASE
        WHEN usual_count IS NULL OR usual_count = 0 THEN 'NO_BASELINE'
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count < usual_count / 2 THEN 'LOW'
        WHEN row_count > usual_count * 2 THEN 'HIGH'
        ELSE 'OK'
    END AS status
FROM days LEFT JOIN baselines USING (store_id, load_date)
