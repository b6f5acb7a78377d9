SELECT table_name, id AS natural_id, count(*) AS row_count, count(DISTINCT content) AS variant_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(DISTINCT content) FILTER (ingested_at IS NOT DISTINCT FROM last_load) > 1 AS tied_latest
FROM (SELECT *, max(ingested_at) OVER (PARTITION BY table_name, id) AS last_load FROM ${bronze_rows})
WHERE id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
