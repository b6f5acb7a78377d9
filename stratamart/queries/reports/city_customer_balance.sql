WITH homes AS (
    SELECT customer_id, city, last_day(month) AS month_end
    FROM generate_series(DATE '2019-12-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months(month)
    JOIN dim_customer ON last_day(month) BETWEEN start_date AND end_date
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, month ORDER BY start_date DESC, customer_sk DESC)
), compared AS (
    FROM (SELECT customer_id, month_end, [city] AS home FROM homes)
    FULL JOIN (SELECT customer_id, last_day(month_end + 1) AS month_end, [city] AS former FROM homes)
    USING (customer_id, month_end)
), entries(month_end, place, lives, arrived, moved) AS (
    SELECT month_end, home, true, home IS DISTINCT FROM former, former IS NOT NULL FROM compared
    UNION ALL SELECT month_end, former, false, false, false FROM compared WHERE home IS DISTINCT FROM former
)
SELECT month_end, place[1] AS city, count(*) FILTER (lives) AS customer_count, count(*) FILTER (arrived) AS arrivals,
    count(*) FILTER (arrived AND moved) AS moved_in, count(*) FILTER (NOT lives) AS departures
FROM entries
WHERE place IS NOT NULL AND month_end BETWEEN '2020-01-31' AND '2024-01-31'
GROUP BY ALL
