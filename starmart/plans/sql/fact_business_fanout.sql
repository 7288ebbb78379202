-- This really makes the multiplying join that the job only calculates.
WITH multiplied AS (
    SELECT business_id, count(v.review_id) AS total_reviews, avg(v.stars) AS average_review_stars,
           count(t.text) AS total_tips, avg(r.stars) AS average_stars
    FROM rating_rows r
    LEFT JOIN chosen_tips t USING (business_id)
    LEFT JOIN unique_reviews v USING (business_id)
    GROUP BY business_id
)
SELECT r.business_id, rating_id AS id_rating, business_key AS id_category, business_key AS location_id,
       c.business_id AS business_id_checkin, c.total_checkin, d.a_date,
       total_reviews, average_review_stars, total_tips, average_stars, business_key AS hours_id,
       row_number() OVER (ORDER BY rating_id, d.a_date NULLS FIRST) AS id_fact_business
FROM rating_rows r
JOIN kept k ON k.business_id = r.business_id
JOIN multiplied m ON m.business_id = r.business_id
LEFT JOIN chosen_checkins c ON c.business_id = r.business_id
LEFT JOIN (SELECT DISTINCT business_id, a_date FROM unique_reviews) d ON d.business_id = r.business_id
