WITH rated AS (
    SELECT business_id, date_trunc('month', date)::DATE AS month_start, stars
    FROM unique_reviews
    WHERE date IS NOT NULL AND stars IS NOT NULL
), history AS (
    SELECT m.*, r.stars, date_diff('month', r.month_start, m.month_start) AS age
    FROM (SELECT DISTINCT business_id, month_start FROM rated) m
    JOIN rated r ON r.business_id = m.business_id AND r.month_start <= m.month_start
)
SELECT business_id, month_start,
       count(*) FILTER (age = 0) AS month_reviews, avg(stars) FILTER (age = 0) AS month_stars,
       count(*) FILTER (age < 12) AS trailing_reviews, avg(stars) FILTER (age < 12) AS trailing_stars,
       avg(stars) AS cumulative_stars
FROM history
GROUP BY ALL
