-- The fact table after the load. The new keys are one of many possible choices.
WITH resolved AS ${resolved_sales}
FROM fact_sales ANTI JOIN resolved USING (transaction_id)
UNION ALL
SELECT coalesce(sales_sk, 1_000_000_000_000_000 + row_number() OVER (ORDER BY transaction_id)), resolved.*
FROM resolved LEFT JOIN fact_sales USING (transaction_id)
