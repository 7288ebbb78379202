WITH spellings AS (
    SELECT *, count(*) AS business_count, lower(trim(regexp_replace(spelling, ' +', ' ', 'g'), ' ')) AS folded
    FROM (
        SELECT 'city' AS kind, state, city AS spelling FROM kept
        UNION ALL
        SELECT 'category', NULL, category_name FROM listings
    )
    GROUP BY kind, state, spelling
)
SELECT s.kind, s.state, s.spelling, s.business_count,
       first(u.spelling ORDER BY u.business_count DESC, u.spelling) AS usual_spelling,
       max(u.business_count) AS usual_count
FROM spellings s
JOIN spellings u ON u.kind = s.kind AND u.state IS NOT DISTINCT FROM s.state AND u.folded = s.folded
GROUP BY ALL
HAVING usual_spelling <> s.spelling
