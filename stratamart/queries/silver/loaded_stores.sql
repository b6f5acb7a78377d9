-- The store dimension after the load. The new keys are one of many possible choices.
WITH sent AS ${latest_stores}
FROM dim_store ANTI JOIN sent USING (store_id)
UNION ALL
SELECT coalesce(store_sk, 1_000_000_000_000_000 + row_number() OVER (ORDER BY store_id)), store_id,
    trim(sent.store_name, ' '), trim(sent.region, ' ')
FROM sent LEFT JOIN dim_store USING (store_id)
