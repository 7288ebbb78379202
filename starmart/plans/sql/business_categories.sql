SELECT business_id, category_name, name, address, city, state, postal_code, latitude, longitude,
       stars, review_count
FROM listings
