WITH happenings AS (
    SELECT business_id, a_date, 'review' AS kind, stars FROM unique_reviews
    UNION ALL
    SELECT business_id, tip_time::DATE, 'tip', NULL FROM (SELECT DISTINCT * FROM timed_tips)
    UNION ALL
    SELECT business_id, checkin_time::DATE, 'checkin', NULL FROM visits
)
SELECT year_full, month_number, category_name,
       grouping(year_full, month_number, category_name)::INT AS rolled_up,
       count(*) FILTER (kind = 'review') AS total_reviews,
       avg(h.stars) AS average_stars,
       count(*) FILTER (kind = 'tip') AS total_tips,
       count(*) FILTER (kind = 'checkin') AS total_checkins
FROM happenings h
JOIN kept USING (business_id)
JOIN real_days USING (a_date)
GROUP BY CUBE (year_full, month_number, category_name)
HAVING count(*) > 0
