WITH years AS (
    SELECT DISTINCT user_id, year::BIGINT AS year FROM elite_years WHERE year IS NOT NULL
), spells AS (
    SELECT s.user_id, s.year AS first_year, min(e.year) AS last_year
    FROM (SELECT * FROM years y ANTI JOIN years p ON p.user_id = y.user_id AND p.year = y.year - 1) s
    JOIN (SELECT * FROM years y ANTI JOIN years n ON n.user_id = y.user_id AND n.year = y.year + 1) e
        ON e.user_id = s.user_id AND e.year >= s.year
    GROUP BY ALL
)
SELECT s.user_id, first_year::INT AS first_year, last_year::INT AS last_year,
       (last_year - first_year + 1)::INT AS year_count, count(review_id) AS total_reviews
FROM spells s
LEFT JOIN unique_reviews r ON r.user_id = s.user_id AND year(date) BETWEEN first_year AND last_year
GROUP BY s.user_id, s.first_year, s.last_year
