SELECT review_id, business_id, user_id, date, stars FROM unique_reviews ORDER BY review_id LIMIT 100000
