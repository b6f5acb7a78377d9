SELECT * EXCLUDE (sale_date)
FROM ${latest_sales}
JOIN (SELECT transaction_id, count(*) - 1 AS removed_rows FROM raw_sales GROUP BY ALL) USING (transaction_id)
