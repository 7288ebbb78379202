SELECT category_name,
       count(*) FILTER (r.stars = 1) AS stars_1,
       count(*) FILTER (r.stars = 2) AS stars_2,
       count(*) FILTER (r.stars = 3) AS stars_3,
       count(*) FILTER (r.stars = 4) AS stars_4,
       count(*) FILTER (r.stars = 5) AS stars_5,
       count(review_id) FILTER (r.stars IS NULL OR r.stars NOT BETWEEN 1 AND 5) AS stars_other,
       median(r.stars::DOUBLE) FILTER (r.stars BETWEEN 1 AND 5) AS median_stars
FROM listings LEFT JOIN unique_reviews r USING (business_id)
GROUP BY category_name
