WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS n
    FROM (
        SELECT *, ingested_at::DATE AS day FROM ${cleaned_customers} WHERE ingested_at IS NOT NULL
        QUALIFY from_latest = min(from_latest) OVER (PARTITION BY customer_id, day)
    )
), replay(customer_id, n, opens, city, address) AS (
    SELECT customer_id, n, true, city, address FROM days WHERE n = 1
    UNION ALL
    SELECT d.customer_id, d.n, d.city != r.city OR d.address != r.address AS moved,
        if(moved, d.city, r.city), if(moved, d.address, r.address)
    FROM replay AS r JOIN days AS d ON d.customer_id = r.customer_id AND d.n = r.n + 1
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, customer_name, email, city, address,
    day AS start_date, coalesce(lead(day) OVER w - 1, DATE '9999-12-31') AS end_date,
    (lead(day) OVER w IS NULL)::INTEGER AS is_active
FROM days SEMI JOIN (FROM replay WHERE opens) USING (customer_id, n)
WINDOW w AS (PARTITION BY customer_id ORDER BY day)
