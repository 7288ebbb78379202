WITH sized AS (
    SELECT business_id, category_name, count(*) OVER (PARTITION BY category_name) AS size FROM listings
)
SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS both_count,
       a.size AS a_count, b.size AS b_count,
       count(*) * (SELECT count(*) FROM kept) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.category_name < b.category_name
GROUP BY a.category_name, b.category_name, a.size, b.size
