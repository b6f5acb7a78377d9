WITH stored AS (SELECT table_name, id, count(*) AS n FROM ${bronze_rows} GROUP BY ALL),
sent AS (SELECT table_name, file_ts, id, count(*) AS n FROM ${delivered_lines} WHERE reason IS NULL GROUP BY ALL),
met AS (
    SELECT *, n = 1 AND table_name IN ('raw_customers', 'raw_stores') AS overwrites, coalesce(
        (SELECT n FROM stored WHERE table_name = s.table_name AND id = s.id),
        (SELECT arg_min(n, file_ts) FROM sent WHERE table_name = s.table_name AND id = s.id AND file_ts < s.file_ts)
    ) AS held
    FROM sent AS s
), ledger AS (
    SELECT file_name, table_name, file_ts,
        coalesce(sum(n) FILTER (held IS NULL), 0)::BIGINT AS inserted_rows,
        coalesce(sum(held) FILTER (overwrites), 0)::BIGINT AS updated_rows,
        coalesce(sum(n) FILTER (held IS NOT NULL AND NOT overwrites), 0)::BIGINT AS skipped_lines
    FROM ${deliveries} LEFT JOIN met USING (table_name, file_ts)
    GROUP BY ALL
)
SELECT ledger.*,
    (coalesce(earlier, 0) + sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY file_ts))::BIGINT AS row_count
FROM ledger LEFT JOIN (SELECT table_name, sum(n) AS earlier FROM stored GROUP BY ALL) USING (table_name)
