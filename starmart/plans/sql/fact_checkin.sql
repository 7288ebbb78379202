SELECT business_id, checkin_time, checkin_time::DATE AS a_date,
       row_number() OVER history AS visit_number,
       date_diff('second', lag(checkin_time) OVER history, checkin_time) AS gap_seconds
FROM visits
WINDOW history AS (PARTITION BY business_id ORDER BY checkin_time)
