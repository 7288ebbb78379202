SELECT t.business_id, t.user_id, tip_time, count(review_id) AS reviews_so_far, avg(stars) AS stars_so_far,
       first(review_id ORDER BY date DESC, review_id) FILTER (r.user_id = t.user_id) AS own_review_id,
       first(stars ORDER BY date DESC, review_id) FILTER (r.user_id = t.user_id) AS own_stars
FROM (SELECT DISTINCT business_id, user_id, tip_time FROM timed_tips) t
LEFT JOIN unique_reviews r ON r.business_id = t.business_id AND r.date <= tip_time
WHERE t.business_id IS NOT NULL AND t.user_id IS NOT NULL AND tip_time IS NOT NULL
GROUP BY t.business_id, t.user_id, tip_time
