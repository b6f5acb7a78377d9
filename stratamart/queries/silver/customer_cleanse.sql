SELECT customer_id, customer_name, email, city, address FROM ${cleaned_customers} WHERE from_latest = 1
