WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS degree
    FROM (SELECT DISTINCT user_id, friend_id FROM friendships WHERE user_id <> friend_id)
), ranks (iteration, user_id, score) AS (
    SELECT 0, user_id, 1 / count(*) OVER () FROM network_users
    UNION ALL
    SELECT iteration + 1, user_id,
           0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0) + dangling / count(*) OVER ())
    FROM (
        SELECT *, sum(if(user_id IN (SELECT user_id FROM edges), 0, score)) OVER () AS dangling FROM ranks
    )
    LEFT JOIN (
        SELECT friend_id AS user_id, sum(score / degree) AS received
        FROM ranks JOIN edges USING (user_id) GROUP BY friend_id
    ) USING (user_id)
    WHERE iteration < 20
)
SELECT user_id, score FROM ranks WHERE iteration = 20
