WITH RECURSIVE reached (user_id, hops, nearest_elite_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM elite_years WHERE year IS NOT NULL
    UNION ALL
    SELECT l.friend_id, min(hops) + 1, min(nearest_elite_id)
    FROM reached JOIN mutual_links l USING (user_id)
    WHERE l.friend_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY l.friend_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM user_profiles) LEFT JOIN reached USING (user_id)
