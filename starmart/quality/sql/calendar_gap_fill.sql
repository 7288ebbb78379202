WITH span AS (
    SELECT unnest(generate_series(min(a_date), max(a_date), INTERVAL 1 DAY))::DATE AS a_date FROM unique_reviews
)
SELECT a_date, isodow(a_date)::INT AS day_of_week, dayofyear(a_date)::INT AS day_of_year,
       month(a_date)::INT AS month_number, quarter(a_date)::INT AS quarter, year(a_date)::INT AS year_full,
       (a_date + INTERVAL 1 MONTH)::DATE AS one_month_later, count(review_id) AS total_reviews
FROM span ANTI JOIN real_days USING (a_date) LEFT JOIN unique_reviews USING (a_date)
GROUP BY a_date
