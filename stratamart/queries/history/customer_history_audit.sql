WITH versions AS (
    SELECT *, lead(customer_sk) OVER w AS next_sk, lead(start_date) OVER w - 1 AS due
    FROM dim_customer WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_sk)
), problems(customer_sk, problem, days) AS (
    SELECT customer_sk, 'gap', due - end_date FROM versions WHERE end_date < due
    UNION ALL SELECT customer_sk, 'overlap', end_date - due FROM versions WHERE end_date > due
    UNION ALL SELECT customer_sk, 'inverted', start_date - end_date FROM versions WHERE end_date < start_date
    UNION ALL SELECT customer_sk, 'active_not_last', NULL FROM versions WHERE is_active = 1 AND next_sk IS NOT NULL
    UNION ALL SELECT customer_sk, 'last_not_active', NULL FROM versions WHERE is_active != 1 AND next_sk IS NULL
)
SELECT customer_sk, problem, customer_id, next_sk, days::INTEGER AS day_count
FROM problems JOIN versions USING (customer_sk)
