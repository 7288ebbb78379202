SELECT fiscal_year_full, fiscal_quarter,
       CASE WHEN is_holiday = 'Y' THEN 'holiday' WHEN is_workday = 'Y' THEN 'workday' ELSE 'other' END AS day_type,
       count(DISTINCT a_date) AS day_count, count(review_id) AS total_reviews,
       count(review_id) / count(DISTINCT a_date) AS reviews_per_day, avg(stars) AS average_stars
FROM real_days LEFT JOIN unique_reviews USING (a_date)
GROUP BY ALL
