WITH ids(id) AS (SELECT transaction_id::HUGEINT FROM raw_sales UNION SELECT transaction_id FROM fact_sales)
SELECT (id + 1)::BIGINT AS gap_start, (next_id - 1)::BIGINT AS gap_end, try_cast(next_id - id - 1 AS BIGINT) AS missing_ids
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids WHERE id IS NOT NULL)
WHERE next_id - id > 1
