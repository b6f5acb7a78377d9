WITH judged AS (
    SELECT *, (
        list_count([customer_sk, product_sk, store_sk]) = 3 AND amount > 0
        AND txn_date BETWEEN '2020-01-01' AND '2024-02-01'
    ) IS true AS good
    FROM fact_sales
), candidates(step_no, size, bad, amount) AS (
    SELECT 1, count(*), 0, sum(amount) FROM judged WHERE good AND txn_date < '2023-01-01'
    UNION ALL SELECT 2, count(*), 0, sum(amount) FROM judged WHERE good
    UNION ALL SELECT 3, count(*), count(*) FILTER (NOT good), sum(amount) FROM judged
), steps AS (
    SELECT step_no, if(bad = 0, 'PUBLISHED', 'REFUSED') AS outcome, size AS candidate_rows, bad AS bad_rows,
        if(bad = 0, step_no, step_no - 1) AS visible_version
    FROM candidates
    UNION ALL SELECT 4, 'ROLLED_BACK', NULL, NULL, max(step_no) - 1 FROM candidates WHERE bad = 0
)
SELECT steps.*, size AS visible_rows, coalesce(amount, 0)::DECIMAL(20, 2) AS visible_amount
FROM steps JOIN candidates ON candidates.step_no = visible_version
