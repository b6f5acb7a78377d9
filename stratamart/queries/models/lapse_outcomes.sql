-- What the lapse chances are judged by.
SELECT customer_id, DATE '2022-12-31' - max(txn_date) FILTER (txn_date <= '2022-12-31') AS idle_days,
    NOT bool_or(txn_date BETWEEN '2023-01-01' AND '2023-03-31') AS lapsed
FROM ${purchases} GROUP BY customer_id HAVING idle_days IS NOT NULL
