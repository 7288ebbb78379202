WITH RECURSIVE labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM network_users
    UNION ALL
    SELECT l.friend_id, min(changed.component_id)
    FROM labels changed
    JOIN mutual_links l ON l.user_id = changed.user_id
    JOIN recurring.labels known ON known.user_id = l.friend_id
    WHERE changed.component_id < known.component_id
    GROUP BY l.friend_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
