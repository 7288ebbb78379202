SELECT state, city, category_name,
       row_number() OVER (
           PARTITION BY state, city, category_name ORDER BY average_stars DESC, rated_reviews DESC, business_id
       )::INT AS position,
       business_id, name, rated_reviews, average_stars
FROM listings
JOIN (
    SELECT business_id, count(stars) AS rated_reviews, sum(stars) / count(stars) AS average_stars
    FROM unique_reviews GROUP BY business_id HAVING count(stars) >= 5
) USING (business_id)
QUALIFY position <= 5
