WITH compared AS (
    SELECT 'business' AS kind, business_id AS entity_id, review_count AS declared_reviews,
           count(review_id) AS actual_reviews, b.stars AS declared_stars, avg(r.stars) AS actual_stars
    FROM (SELECT DISTINCT * FROM businesses) b LEFT JOIN unique_reviews r USING (business_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'user', user_id, review_count, count(review_id), average_stars, avg(stars)
    FROM (SELECT DISTINCT * FROM user_profiles) LEFT JOIN unique_reviews USING (user_id)
    GROUP BY ALL
)
SELECT *,
       CASE sign(declared_reviews::HUGEINT - actual_reviews)
           WHEN 0 THEN 'equal' WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'unknown'
       END AS status
FROM compared
