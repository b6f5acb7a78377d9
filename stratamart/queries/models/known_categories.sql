SELECT product_id, nullif(lower(trim(category, ' ')), '') AS known_category FROM dim_product
