WITH mentions AS (
    SELECT DISTINCT review_id, business_id, stars, lower(word) AS term
    FROM unique_reviews, unnest(regexp_extract_all(text, '\p{L}+')) AS found (word)
    WHERE stars BETWEEN 1 AND 5
), terms AS (
    SELECT category_name, term, count(*) AS total_reviews, count(*) FILTER (m.stars <= 2) AS low_reviews
    FROM mentions m JOIN listings USING (business_id)
    GROUP BY ALL
)
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY low_reviews / total_reviews DESC, term)::INT AS position,
       term, total_reviews, low_reviews, low_reviews / total_reviews AS low_share
FROM terms
WHERE low_reviews >= 5
QUALIFY position <= 10
