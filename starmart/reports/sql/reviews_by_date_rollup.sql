SELECT *, row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST, rolled_up DESC)::INT AS position
FROM (
    SELECT year, month, grouping(year, month)::INT AS rolled_up, count(*) AS total_reviews
    FROM (SELECT year(date)::INT AS year, month(date)::INT AS month FROM unique_reviews)
    GROUP BY ROLLUP (year, month)
)
