WITH RECURSIVE folded AS (
    SELECT customer_id, lower(trim(COLUMNS(['email', 'city', 'address']), ' '))
    FROM raw_customers WHERE customer_id IS NOT NULL
), marks(customer_id, mark) AS (
    SELECT customer_id, [email] FROM folded WHERE contains(email, '@')
    UNION SELECT customer_id, [city, address] FROM folded WHERE city != '' AND address != ''
), spokes(one, other) AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY mark) FROM marks
), links AS (
    FROM spokes UNION SELECT other, one FROM spokes
), labels(customer_id, label) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM folded
    UNION ALL
    SELECT other, min(changed.label)
    FROM labels AS changed
    JOIN links ON one = changed.customer_id
    JOIN recurring.labels AS known ON known.customer_id = other AND changed.label < known.label
    GROUP BY other
)
SELECT customer_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
