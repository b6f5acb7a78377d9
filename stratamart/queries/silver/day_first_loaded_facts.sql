-- The fact table after a load that also reads dd-MM-yyyy. The new keys are one of many possible choices.
WITH day_first AS (
    SELECT transaction_id, try_strptime(txn_date, '%d-%m-%Y')::DATE AS sale_date
    FROM ${latest_sales} WHERE txn_date SIMILAR TO '[0-9]{2}-[0-9]{2}-[0-9]{4}' AND txn_date[7:] != '0000'
)
SELECT f.* REPLACE (coalesce(txn_date, sale_date) AS txn_date)
FROM ${loaded_facts} AS f LEFT JOIN day_first USING (transaction_id)
