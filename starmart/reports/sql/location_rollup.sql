SELECT state, city, postal_code, grouping(state, city, postal_code)::INT AS rolled_up,
       count(DISTINCT business_id) AS business_count, count(review_id) AS total_reviews,
       count(DISTINCT user_id) AS reviewers, avg(r.stars) AS average_stars
FROM kept LEFT JOIN unique_reviews r USING (business_id)
GROUP BY ROLLUP (state, city, postal_code)
