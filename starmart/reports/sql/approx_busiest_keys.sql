SELECT kind, entity_id, count(*) AS estimated_rows
FROM (
    SELECT 'business' AS kind, business_id AS entity_id FROM reviews
    UNION ALL
    SELECT 'user', user_id FROM reviews
)
WHERE entity_id IS NOT NULL
GROUP BY kind, entity_id
QUALIFY count(*) * 1000 >= sum(count(*)) OVER (PARTITION BY kind)
