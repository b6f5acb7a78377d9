SELECT * EXCLUDE (from_latest), count(*) OVER (PARTITION BY customer_id) AS rows_seen
FROM ${cleaned_customers} QUALIFY from_latest = 1
