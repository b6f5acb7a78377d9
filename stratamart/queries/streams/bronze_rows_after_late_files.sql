-- The size of Bronze if each source's newest delivery is merged first. An id is inserted by the first file to bring it.
SELECT (SELECT count(*) FROM ${bronze_rows}) + count(*) AS row_count
FROM (
    FROM ${delivered_lines} ANTI JOIN ${bronze_rows} USING (table_name, id)
    WHERE reason IS NULL
    QUALIFY id IS NULL OR rank() OVER (PARTITION BY table_name, id ORDER BY from_newest > 1, file_ts) = 1
)
