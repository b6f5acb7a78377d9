-- Bronze sales with the date that their text names, if it is exactly a real yyyy-MM-dd date.
SELECT *,
    CASE WHEN txn_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND txn_date >= '0001'
        THEN try_cast(txn_date AS DATE) END AS sale_date
FROM raw_sales
