SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_rating_id, name, average_stars, review_count,
       member_since
FROM (SELECT DISTINCT * FROM user_profiles)
