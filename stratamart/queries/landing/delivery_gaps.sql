WITH delivered AS (
    SELECT source_name, try_strptime(file_path[-18:-5], '%d%m%Y%H%M%S')::DATE AS day
    FROM landing_files JOIN ${sources} ON size_bytes > 0 AND regexp_full_match(
        file_path, '(sftp-landing|archive/sftp/' || source_name || ')/' || prefix || '_[0-9]{14}\.csv'
    )
), missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY source_name ORDER BY day))::INTEGER AS stretch
    FROM (
        SELECT source_name, unnest(generate_series(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS day
        FROM ${sources}
    ) ANTI JOIN delivered USING (source_name, day)
)
SELECT source_name, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days
FROM missed GROUP BY source_name, stretch
