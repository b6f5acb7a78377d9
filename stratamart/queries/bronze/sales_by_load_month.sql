-- What Bronze sales hold per month of load time, however their files are laid out.
SELECT date_trunc('month', ingested_at)::DATE AS load_month, count(DISTINCT ingested_at::DATE)::INTEGER AS load_dates,
    count(*) AS row_count, count(DISTINCT transaction_id) AS transaction_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM raw_sales GROUP BY load_month
