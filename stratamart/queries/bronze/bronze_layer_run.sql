WITH lines AS (FROM ${delivered_lines} WHERE from_newest = 1),
stored AS (SELECT table_name, id, count(*) AS held FROM ${bronze_rows} GROUP BY ALL),
sent AS (
    FROM (SELECT table_name, id, count(*) AS n FROM lines WHERE reason IS NULL GROUP BY ALL)
    LEFT JOIN stored USING (table_name, id)
), figures AS (
    SELECT table_name,
        (SELECT file_name FROM ${deliveries} WHERE table_name = s.table_name AND from_newest = 1) AS file_name,
        (SELECT count(reason) FROM lines WHERE table_name = s.table_name) AS malformed_lines,
        (SELECT coalesce(sum(n), 0) FROM sent WHERE table_name = s.table_name AND held IS NULL) AS inserted,
        (SELECT coalesce(sum(held), 0) FROM sent WHERE table_name = s.table_name AND n = 1) AS met_once,
        (SELECT coalesce(sum(held), 0) FROM stored WHERE table_name = s.table_name) AS earlier
    FROM ${sources} AS s
)
SELECT table_name, file_name, malformed_lines, inserted::BIGINT AS inserted_rows,
    if(table_name IN ('raw_customers', 'raw_stores'), met_once, 0)::BIGINT AS updated_rows,
    (earlier + inserted)::BIGINT AS row_count
FROM figures
