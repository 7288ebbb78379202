SELECT DISTINCT friend_id, user_id FROM friendships
