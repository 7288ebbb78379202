SELECT business_id, name, city, state, latitude, longitude, k.stars,
       (SELECT string_agg(category_name, ',' ORDER BY category_name) FROM listings l WHERE l.business_id = k.business_id)
           AS categories,
       coalesce(r.total_reviews, 0) AS total_reviews, average_review_stars,
       (SELECT count(text) FROM chosen_tips t WHERE t.business_id = k.business_id) AS total_tips,
       total_checkin, first_review_day, last_review_day,
       coalesce(r.reviewers, 0) AS reviewers, coalesce(r.elite_reviewers, 0) AS elite_reviewers
FROM kept k
LEFT JOIN chosen_checkins USING (business_id)
LEFT JOIN (
    SELECT business_id, count(*) AS total_reviews, avg(stars) AS average_review_stars, min(a_date) AS first_review_day,
           max(a_date) AS last_review_day, count(DISTINCT user_id) AS reviewers,
           count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM elite_years)) AS elite_reviewers
    FROM unique_reviews GROUP BY business_id
) r USING (business_id)
