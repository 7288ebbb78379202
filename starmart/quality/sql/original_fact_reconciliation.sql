WITH counted AS (
    SELECT business_id, count(DISTINCT piece) AS ratings,
           count(DISTINCT nullif(trim(piece, ' '), 'None')) AS true_categories,
           (SELECT count(*) FROM unique_reviews r WHERE r.business_id = b.business_id) AS true_reviews,
           (SELECT count(DISTINCT [a_date]) FROM unique_reviews r WHERE r.business_id = b.business_id) AS review_days,
           (SELECT count(*) FROM chosen_tips t WHERE t.business_id = b.business_id) AS tippers,
           (SELECT count(text) FROM chosen_tips t WHERE t.business_id = b.business_id) AS true_tips
    FROM complete_businesses b, unnest(string_split(categories, ',')) AS pieces (piece)
    WHERE piece <> 'None'
    GROUP BY business_id
)
SELECT business_id, ratings * greatest(review_days, 1) AS stored_rows,
       ratings * greatest(tippers, 1) * true_reviews AS stored_reviews,
       ratings * true_tips * greatest(true_reviews, 1) AS stored_tips,
       true_reviews, true_tips, true_categories,
       CASE WHEN true_categories = 0 THEN 'extra'
            WHEN stored_reviews = true_reviews AND stored_tips = true_tips THEN 'equal'
            ELSE 'inflated' END AS status
FROM counted
