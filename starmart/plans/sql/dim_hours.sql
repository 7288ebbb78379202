SELECT business_key AS hours_id, business_id, unnest(hours) FROM kept
