WITH sent AS (SELECT * EXCLUDE (from_oldest, from_newest) FROM ${delivered_stores} WHERE from_newest = 1),
once AS (FROM sent QUALIFY count(*) OVER (PARTITION BY store_id) = 1)
FROM raw_stores ANTI JOIN once USING (store_id)
UNION ALL SELECT once.* FROM once JOIN raw_stores USING (store_id)
UNION ALL FROM sent ANTI JOIN raw_stores USING (store_id)
