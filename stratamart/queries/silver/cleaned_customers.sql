-- Bronze customers that have an id, cleaned, with each row's place among its customer's rows, latest first.
SELECT customer_id,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(r.customer_name, ' '), ' ')], ' ')
        AS customer_name,
    lower(trim(r.email, ' ')) AS email, trim(r.city, ' ') AS city, trim(r.address, ' ') AS address, ingested_at,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ingested_at DESC, r.customer_name DESC, r.email DESC, r.city DESC, r.address DESC, last_updated DESC
    ) AS from_latest
FROM raw_customers AS r WHERE customer_id IS NOT NULL
