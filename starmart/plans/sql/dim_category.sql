SELECT business_key AS category_id, business_id, category_name FROM kept
