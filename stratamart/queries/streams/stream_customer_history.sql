WITH loads AS (
    FROM ${cleaned_customers} WHERE ingested_at IS NOT NULL
    QUALIFY from_latest = min(from_latest) OVER (PARTITION BY customer_id, ingested_at)
), openings AS (
    FROM loads
    QUALIFY [city, address] IS DISTINCT FROM lag([city, address]) OVER (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to, city, address,
    (valid_to IS NULL)::INTEGER AS is_active
FROM openings
