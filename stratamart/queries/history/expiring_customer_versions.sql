FROM ${loaded_customers} SEMI JOIN (FROM dim_customer WHERE is_active = 1) USING (customer_sk) WHERE is_active = 0
