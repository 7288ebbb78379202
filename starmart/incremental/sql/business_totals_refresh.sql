SELECT business_id, coalesce(reviews_before, 0) AS reviews_before, coalesce(total_reviews, 0) AS total_reviews,
       average_review_stars
FROM (SELECT business_id, count(*) AS reviews_before FROM unique_reviews GROUP BY ALL)
FULL JOIN (
    SELECT business_id, count(*) AS total_reviews, avg(stars) AS average_review_stars
    FROM changed_reviews GROUP BY ALL
) USING (business_id)
WHERE business_id IS NOT NULL
