SELECT business_key AS location_id, business_id, address, city, state, postal_code FROM kept
