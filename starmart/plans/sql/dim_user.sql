SELECT DISTINCT user_id, cool, fans, funny, compliment_note, name, average_stars, review_count, member_since
FROM user_profiles
