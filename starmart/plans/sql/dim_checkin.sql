SELECT row_number() OVER (ORDER BY business_id) AS checkin_id, business_id, total_checkin,
       substr(date, 1, 4000) AS date
FROM chosen_checkins
