SELECT rating_id, business_id, name, stars, review_count FROM rating_rows
