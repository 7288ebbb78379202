SELECT category_name, count(*) AS total_reviews,
       row_number() OVER (ORDER BY count(*) DESC, category_name)::INT AS position
FROM kept JOIN unique_reviews USING (business_id)
GROUP BY category_name
