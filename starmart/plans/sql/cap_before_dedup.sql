SELECT DISTINCT review_id, business_id, user_id, date, stars
FROM (SELECT * FROM reviews ORDER BY review_id LIMIT 100000)
