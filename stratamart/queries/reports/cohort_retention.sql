WITH bought AS (
    SELECT *, date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month FROM ${purchases}
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INTEGER AS month_offset,
    count(DISTINCT customer_id) AS buyer_count, cohort_size, buyer_count / cohort_size AS retention,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
