WITH followings AS (
    SELECT r.review_id, l.friend_id
    FROM unique_reviews r
    JOIN mutual_links l ON l.user_id = r.user_id
    JOIN unique_reviews f ON f.user_id = l.friend_id AND f.business_id = r.business_id
    WHERE f.date < r.date AND f.date >= r.date - INTERVAL 720 HOUR
)
SELECT user_id, count(DISTINCT review_id) AS total_reviews,
       count(DISTINCT review_id) FILTER (friend_id IS NOT NULL) AS following_reviews,
       count(DISTINCT friend_id) AS followed_friends
FROM unique_reviews LEFT JOIN followings USING (review_id)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
GROUP BY user_id
