WITH files AS (
    SELECT file_path, source_name, zone_name, split_part(file_path, '/', 2) AS file_name,
        try_strptime(regexp_extract(file_name, prefix || '_([0-9]{14})\.csv', 1), '%d%m%Y%H%M%S') AS stamp,
        CASE WHEN year(stamp) >= 1 THEN stamp END AS file_ts
    FROM landing_files
    JOIN (VALUES ('sftp', 'sftp-landing'), ('bronze', 'bronze'), ('silver', 'silver')) AS zones(zone_name, folder)
        ON split_part(file_path, '/', 1) = folder AND len(string_split(file_path, '/')) = 2
    JOIN ${sources} ON contains(split_part(file_path, '/', 2), prefix)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_name, source_name ORDER BY file_ts DESC NULLS LAST, file_path) AS n
    FROM files
)
SELECT file_path, source_name, zone_name, file_ts,
    CASE WHEN file_ts IS NULL THEN 'UNPARSEABLE' WHEN n = 1 THEN 'KEEP' ELSE 'ARCHIVE' END AS outcome,
    if(outcome = 'ARCHIVE', concat_ws('/', 'archive', zone_name, source_name, file_name), file_path) AS final_path
FROM ranked
