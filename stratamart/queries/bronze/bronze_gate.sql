WITH counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM ${bronze_rows}),
checks AS (
    SELECT table_name, count(copies) AS row_count,
        (count(copies) = 0)::BIGINT AS not_empty,
        count(copies) - count(id) AS null_id,
        count(copies) - count(ingested_at) AS null_ingested_at,
        count(DISTINCT id) FILTER (copies > 1) AS duplicate_id
    FROM ${sources} LEFT JOIN counted USING (table_name)
    GROUP BY ALL
)
SELECT table_name, check_name, row_count, failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM checks UNPIVOT (failures FOR check_name IN (not_empty, null_id, null_ingested_at, duplicate_id))
