-- Each source with its file prefix, its Bronze table and the types of its fields.
SELECT * FROM (VALUES
    ('customers', 'customers_src', 'raw_customers', ['bigint', 'text', 'text', 'text', 'text', 'text']),
    ('products', 'products_src', 'raw_products', ['bigint', 'text', 'text', 'price']),
    ('stores', 'stores_src', 'raw_stores', ['bigint', 'text', 'text']),
    ('sales', 'sales_transactions_src', 'raw_sales', ['bigint', 'bigint', 'bigint', 'bigint', 'int', 'text'])
) AS sources(source_name, prefix, table_name, types)
