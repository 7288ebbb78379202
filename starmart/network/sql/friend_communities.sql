WITH RECURSIVE voters AS (
    SELECT user_id, friend_id FROM mutual_links UNION SELECT user_id, user_id FROM mutual_links
), labels (iteration, user_id, community_id) AS (
    SELECT DISTINCT 0, user_id, user_id FROM mutual_links
    UNION ALL
    SELECT iteration + 1, user_id, first(community_id ORDER BY votes DESC, community_id)
    FROM (
        SELECT iteration, v.user_id, community_id, count(*) AS votes
        FROM voters v JOIN labels l ON l.user_id = v.friend_id
        WHERE iteration < 10
        GROUP BY ALL
    )
    GROUP BY iteration, user_id
)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labels
WHERE iteration = 10
