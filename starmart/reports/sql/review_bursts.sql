SELECT d.business_id, d.a_date, day_reviews, count(p.review_id) AS prior_reviews, day_stars,
       avg(p.stars) AS prior_stars
FROM (
    SELECT business_id, a_date, count(*) AS day_reviews, avg(stars) AS day_stars
    FROM unique_reviews
    WHERE business_id IS NOT NULL AND a_date IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
) d
LEFT JOIN unique_reviews p ON p.business_id = d.business_id AND p.a_date BETWEEN d.a_date - 30 AND d.a_date - 1
GROUP BY d.business_id, d.a_date, day_reviews, day_stars
HAVING 6 * day_reviews >= count(p.review_id)
