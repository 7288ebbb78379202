WITH happenings AS (
    SELECT business_id, date AS time, 'review' AS kind, user_id FROM unique_reviews
    UNION ALL
    SELECT business_id, tip_time, 'tip', user_id FROM (SELECT DISTINCT * FROM timed_tips)
    UNION ALL
    SELECT business_id, checkin_time, 'checkin', NULL FROM visits
)
SELECT business_id, date_trunc('month', time)::DATE AS month_start,
       count(*) FILTER (kind = 'review') AS total_reviews,
       count(*) FILTER (kind = 'tip') AS total_tips,
       count(*) FILTER (kind = 'checkin') AS total_checkins,
       count(DISTINCT user_id) AS active_users
FROM happenings
WHERE business_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
