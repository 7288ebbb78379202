SELECT year(date)::INT AS year, e.user_id IS NOT NULL AS is_elite, count(*) AS total_reviews,
       count(DISTINCT r.user_id) AS reviewers, avg(stars) AS average_stars, avg(funny) AS average_funny,
       avg(length(text)) AS average_length
FROM unique_reviews r
LEFT JOIN (SELECT DISTINCT * FROM elite_years) e ON e.user_id = r.user_id AND e.year = year(date)
WHERE r.user_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
