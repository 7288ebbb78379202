SELECT k.business_id,
       id_rating,
       business_key AS id_category,
       business_key AS location_id,
       c.business_id AS business_id_checkin,
       c.total_checkin,
       d.a_date,
       (SELECT count(*) FROM unique_reviews r WHERE r.business_id = k.business_id) AS total_reviews,
       (SELECT avg(stars) FROM unique_reviews r WHERE r.business_id = k.business_id) AS average_review_stars,
       (SELECT count(text) FROM chosen_tips t WHERE t.business_id = k.business_id) AS total_tips,
       k.stars AS average_stars,
       business_key AS hours_id,
       row_number() OVER (ORDER BY id_rating, d.a_date NULLS FIRST) AS id_fact_business
FROM kept k
JOIN (SELECT business_id, min(rating_id) AS id_rating FROM rating_rows GROUP BY ALL) USING (business_id)
LEFT JOIN chosen_checkins c ON c.business_id = k.business_id
LEFT JOIN (SELECT DISTINCT business_id, a_date FROM unique_reviews) d ON d.business_id = k.business_id
