WITH good AS (
    SELECT *, file_ts > min(file_ts) OVER (PARTITION BY transaction_id) AS resent
    FROM (WITH raw_sales AS ${delivered_sales} FROM ${dated_sales})
), totals AS (
    SELECT file_name, count(*) AS good_lines, count(DISTINCT transaction_id) AS transactions,
        count(DISTINCT transaction_id) FILTER (resent) AS resent, sum(quantity) AS quantity,
        min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM good GROUP BY file_name
)
SELECT file_name, file_ts, coalesce(n, 0) AS data_lines, coalesce(good_lines, 0) AS good_lines,
    coalesce(transactions, 0) AS transaction_count, coalesce(resent, 0) AS resent_count,
    coalesce(quantity, 0)::BIGINT AS total_quantity, first_date, last_date
FROM ${deliveries}
LEFT JOIN (SELECT file_name, count(*) AS n FROM ${delivered_lines} GROUP BY ALL) USING (file_name)
LEFT JOIN totals USING (file_name)
WHERE source_name = 'sales'
