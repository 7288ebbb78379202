WITH pointers AS (
    SELECT 'reviews' AS table_name, 'business_id' AS column_name, list(business_id) AS ids FROM reviews
    UNION ALL SELECT 'tips', 'business_id', list(business_id) FROM tips
    UNION ALL SELECT 'checkins', 'business_id', list(substr(business_id, 3, 99)) FROM checkins
    UNION ALL SELECT 'reviews', 'user_id', list(user_id) FROM reviews
    UNION ALL SELECT 'tips', 'user_id', list(user_id) FROM tips
    UNION ALL SELECT 'friendships', 'user_id', list(user_id) FROM friendships
    UNION ALL SELECT 'friendships', 'friend_id', list(friend_id) FROM friendships
    UNION ALL SELECT 'elite_years', 'user_id', list(user_id) FROM elite_years
), judged AS (
    SELECT *, id IS NOT NULL AND if(
               column_name = 'business_id',
               id NOT IN (SELECT business_id FROM businesses),
               id NOT IN (SELECT user_id FROM user_profiles)
           ) AS is_orphan
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM pointers)
)
SELECT table_name, column_name, count(is_orphan) AS row_count, count(is_orphan) - count(id) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_keys
FROM (SELECT table_name, column_name FROM pointers)
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
