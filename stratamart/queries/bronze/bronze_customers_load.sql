WITH sent AS (SELECT * EXCLUDE (from_oldest, from_newest) FROM ${delivered_customers} WHERE from_newest = 1),
once AS (FROM sent QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
FROM raw_customers ANTI JOIN once USING (customer_id)
UNION ALL SELECT once.* FROM once JOIN raw_customers USING (customer_id)
UNION ALL FROM sent ANTI JOIN raw_customers USING (customer_id)
