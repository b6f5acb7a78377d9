WITH texts AS (
    SELECT transaction_id, txn_date AS date_text, trim(txn_date, ' ') AS t,
        CASE
            WHEN t SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(t, '%Y-%m-%d')
            WHEN t SIMILAR TO '[0-9]{2}-[0-9]{2}-[0-9]{4}' THEN try_strptime(t, '%d-%m-%Y')
        END AS parsed,
        CASE WHEN year(parsed) >= 1 THEN parsed::DATE END AS day
    FROM raw_sales
)
SELECT transaction_id, date_text,
    CASE
        WHEN coalesce(t, '') = '' THEN 'missing'
        WHEN day IS NULL THEN 'invalid'
        WHEN t[5] = '-' THEN 'year_first'
        ELSE 'day_first'
    END AS date_form,
    day AS txn_date,
    coalesce(day BETWEEN '2020-01-01' AND '2024-02-01', false) AS in_range
FROM texts
