-- The size of each Bronze table.
SELECT table_name, count(content) AS total_rows, NULL::BIGINT AS active_rows, count(DISTINCT id) AS distinct_ids,
    count(content) - count(id) AS null_ids
FROM ${sources} LEFT JOIN ${bronze_rows} USING (table_name)
GROUP BY table_name
