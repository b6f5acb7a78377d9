WITH customers AS (
    SELECT r, c FROM (
        FROM raw_customers QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id ORDER BY ingested_at DESC, customer_name DESC, email DESC, city DESC, address DESC
        )
    ) AS r JOIN ${cleaned_customers} AS c ON r.customer_id = c.customer_id AND from_latest = 1
), cells(column_name, sent, cleaned) AS (
    SELECT 'customer_name', r.customer_name, c.customer_name FROM customers
    UNION ALL SELECT 'email', r.email, c.email FROM customers
    UNION ALL SELECT 'city', r.city, c.city FROM customers
    UNION ALL SELECT 'address', r.address, c.address FROM customers
    UNION ALL SELECT 'product_name', product_name, trim(product_name, ' ') FROM ${latest_products}
    UNION ALL SELECT 'category', category, trim(category, ' ') FROM ${latest_products}
    UNION ALL SELECT 'store_name', store_name, trim(store_name, ' ') FROM ${latest_stores}
    UNION ALL SELECT 'region', region, trim(region, ' ') FROM ${latest_stores}
), text_columns(table_name, column_name) AS (
    SELECT 'raw_customers', unnest(['customer_name', 'email', 'city', 'address'])
    UNION ALL SELECT 'raw_products', unnest(['product_name', 'category'])
    UNION ALL SELECT 'raw_stores', unnest(['store_name', 'region'])
)
SELECT table_name, column_name, count(sent) AS value_count, count(*) FILTER (sent != cleaned) AS changed_values,
    count(*) FILTER (cleaned = '') AS empty_values
FROM text_columns LEFT JOIN cells USING (column_name) GROUP BY ALL
