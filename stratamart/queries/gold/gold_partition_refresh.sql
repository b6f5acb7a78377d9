WITH earlier AS (SELECT * EXCLUDE (sales_sk) FROM fact_sales),
later AS (SELECT * EXCLUDE (sales_sk) FROM ${loaded_facts}),
tagged AS (
    SELECT 'before' AS tag, * FROM earlier
    UNION ALL SELECT 'after', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT date_trunc('month', txn_date)::DATE AS txn_month,
    count(*) FILTER (tag = 'before') AS rows_before, count(*) FILTER (tag = 'after') AS rows_after,
    count(*) FILTER (tag = 'added') AS rows_added, count(*) FILTER (tag = 'removed') AS rows_removed,
    coalesce(sum(amount) FILTER (tag = 'after'), 0)::DECIMAL(20, 2) AS amount_after,
    rows_added > 0 OR rows_removed > 0 AS rewritten
FROM tagged GROUP BY txn_month
