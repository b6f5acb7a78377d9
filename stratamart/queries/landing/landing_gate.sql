SELECT zone_name, source_name,
    count(file_path) AS files_before,
    greatest(count(file_ts) - 1, 0) AS files_archived,
    files_before - files_archived AS files_left,
    if(files_left <= 1, 'OK', 'FAIL') AS status
FROM (SELECT unnest(['sftp', 'bronze', 'silver']) AS zone_name, source_name FROM ${sources})
LEFT JOIN ${landing_archival} USING (zone_name, source_name)
GROUP BY zone_name, source_name
