WITH kept AS (
    FROM dim_customer QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, start_date)
), survivors AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start
    FROM (
        FROM kept
        QUALIFY lag([city, address]) OVER (PARTITION BY customer_id ORDER BY start_date) IS DISTINCT FROM [city, address]
    )
)
SELECT s.customer_sk, s.customer_id, s.city, s.address, s.start_date,
    coalesce(next_start - 1, DATE '9999-12-31') AS end_date, (next_start IS NULL)::INTEGER AS is_active,
    count(DISTINCT d.customer_sk) - 1 AS absorbed_versions, count(sales_sk) AS fact_rows
FROM dim_customer AS d
ASOF JOIN survivors AS s ON d.customer_id = s.customer_id AND d.start_date >= s.start_date
LEFT JOIN fact_sales AS f ON f.customer_sk = d.customer_sk
GROUP BY ALL
