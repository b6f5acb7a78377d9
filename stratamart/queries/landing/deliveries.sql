-- The landed files that are deliveries, numbered from each source's oldest and from its newest.
SELECT *,
    row_number() OVER (PARTITION BY source_name ORDER BY file_ts) AS from_oldest,
    row_number() OVER (PARTITION BY source_name ORDER BY file_ts DESC) AS from_newest
FROM (
    SELECT *, try_strptime(file_name[-18:-5], '%d%m%Y%H%M%S') AS file_ts
    FROM (SELECT DISTINCT file_name FROM landed_lines)
    JOIN ${sources} ON regexp_full_match(file_name, prefix || '_[0-9]{14}\.csv')
)
WHERE year(file_ts) >= 1
