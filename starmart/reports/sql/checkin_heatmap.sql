SELECT *, total_checkins / sum(total_checkins) OVER (PARTITION BY category_name) AS share
FROM (
    SELECT category_name, isodow(checkin_time)::INT AS day_of_week, hour(checkin_time)::INT AS hour,
           count(*) AS total_checkins
    FROM visits JOIN listings USING (business_id)
    GROUP BY ALL
)
