WITH raw_customers AS ${bronze_customers_load}, raw_products AS ${bronze_products_load},
raw_stores AS ${bronze_stores_load}, raw_sales AS ${bronze_sales_load},
dim_customer AS ${loaded_customers}, dim_product AS ${loaded_products}, dim_store AS ${loaded_stores},
gold AS (
    SELECT 'customers' AS source_name, customer_id AS id, customer_sk AS sk,
        [customer_name, email, city, address] AS shown, ['customer_name', 'email', 'city', 'address'] AS names
    FROM dim_customer WHERE is_active = 1
    UNION ALL SELECT 'products', product_id, product_sk, [product_name, category, unit_price::VARCHAR],
        ['product_name', 'category', 'unit_price']
    FROM dim_product
    UNION ALL SELECT 'stores', store_id, store_sk, [store_name, region], ['store_name', 'region'] FROM dim_store
    UNION ALL SELECT 'sales', transaction_id, sales_sk,
        [customer_id, product_id, store_id, quantity]::VARCHAR[] || [txn_date::VARCHAR],
        ['customer_id', 'product_id', 'store_id', 'quantity', 'txn_date']
    FROM ${loaded_facts}
    LEFT JOIN dim_customer USING (customer_sk) LEFT JOIN dim_product USING (product_sk)
    LEFT JOIN dim_store USING (store_sk)
), lines AS (
    SELECT *, [trim(f, ' ') FOR f IN fields] AS trimmed, CASE source_name
        WHEN 'customers' THEN [
            array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trimmed[2], ' ')], ' '),
            lower(trimmed[3]), trimmed[4], trimmed[5]]
        WHEN 'products' THEN [trimmed[2], trimmed[3], try_cast(fields[4] AS DECIMAL(10, 2))::VARCHAR]
        WHEN 'stores' THEN trimmed[2:3]
        ELSE [try_cast(f AS BIGINT)::VARCHAR FOR f IN fields[2:5]] || [
            if(fields[6] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND fields[6] >= '0001',
                try_cast(fields[6] AS DATE)::VARCHAR, NULL)]
    END AS sent
    FROM ${delivered_lines} WHERE from_newest = 1
), compared AS (
    SELECT *, list_filter(names, lambda n, i: sent[i] IS DISTINCT FROM shown[i]) AS differing
    FROM lines
    LEFT JOIN (FROM gold QUALIFY sk = max(sk) OVER (PARTITION BY source_name, id)) USING (source_name, id)
)
SELECT file_name, line_no, if(reason IS NULL, id, NULL) AS natural_id,
    CASE
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN id IS NULL THEN 'null_id'
        WHEN sk IS NULL THEN 'missing'
        WHEN len(differing) > 0 THEN 'differs'
        ELSE 'equal'
    END AS verdict,
    if(verdict = 'differs', array_to_string(differing, ','), NULL) AS differing_columns
FROM compared
