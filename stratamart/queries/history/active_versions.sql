-- Each customer's active version with the greatest key.
FROM dim_customer WHERE is_active = 1 QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
