WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (
        SELECT DISTINCT business_id, state, city, user_id
        FROM businesses JOIN reviews USING (business_id)
        WHERE user_id IS NOT NULL
    )
), scored AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared_reviewers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (state, city, user_id)
    WHERE a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id)::INT AS position,
       other_id, shared_reviewers, similarity
FROM scored
QUALIFY position <= 5
