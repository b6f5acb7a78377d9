-- The fact table after adding only the transactions that had no fact. The new keys are one of many possible choices.
WITH raw_sales AS (FROM raw_sales ANTI JOIN fact_sales USING (transaction_id))
FROM ${loaded_facts}
