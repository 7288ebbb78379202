WITH yearly AS (
    SELECT category_name, year(date)::INT AS year, count(*) AS total_reviews
    FROM listings JOIN unique_reviews USING (business_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
), market AS (
    SELECT year(date) AS year, count(*) AS size FROM kept JOIN unique_reviews USING (business_id) GROUP BY ALL
)
SELECT y.*, coalesce(p.total_reviews, 0) AS previous_reviews,
       y.total_reviews / p.total_reviews AS growth, y.total_reviews / m.size AS share
FROM yearly y
JOIN market m ON m.year = y.year
LEFT JOIN yearly p ON p.category_name = y.category_name AND p.year = y.year - 1
