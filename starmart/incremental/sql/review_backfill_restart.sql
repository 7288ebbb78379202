SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM unique_reviews
GROUP BY ALL
