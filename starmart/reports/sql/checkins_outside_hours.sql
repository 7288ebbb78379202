WITH judged AS (
    SELECT business_id, checkin_time, bool_or(
               (isodow(checkin_time) = weekday AND minute >= opens AND minute < closes)
               OR (isodow(checkin_time - INTERVAL 1 DAY) = weekday AND minute + 1440 < closes)
           ) AS is_open
    FROM (SELECT *, hour(checkin_time) * 60 + minute(checkin_time) AS minute FROM visits)
    JOIN opening_days USING (business_id)
    WHERE opens IS NOT NULL
    GROUP BY ALL
)
SELECT business_id, count(*) AS total_checkins, count(*) FILTER (NOT is_open) AS outside_checkins,
       outside_checkins / total_checkins AS outside_share
FROM judged
GROUP BY business_id
