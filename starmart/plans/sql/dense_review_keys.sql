SELECT review_id, row_number() OVER (ORDER BY review_id) AS review_key FROM unique_reviews
