SELECT a.user_id,
       row_number() OVER (PARTITION BY a.user_id ORDER BY count(*) DESC, b.user_id)::INT AS position,
       b.user_id AS suggested_id, count(*) AS mutual_friends
FROM mutual_links a
JOIN mutual_links b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
ANTI JOIN mutual_links known ON known.user_id = a.user_id AND known.friend_id = b.user_id
GROUP BY a.user_id, b.user_id
HAVING count(*) >= 2
QUALIFY position <= 5
