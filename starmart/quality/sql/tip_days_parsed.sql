WITH read AS (
    SELECT *, CASE WHEN lower(strftime(named, '%d-%b-%Y')) = lower(date) AND year(named) > 0 THEN named END AS day
    FROM (SELECT *, try_strptime(date, '%d-%b-%Y') AS named FROM timed_tips)
)
SELECT business_id, user_id, date,
       CASE WHEN date IS NULL THEN 'missing' WHEN tip_time IS NOT NULL THEN 'timestamp'
            WHEN day IS NOT NULL THEN 'day' ELSE 'invalid' END AS date_form,
       coalesce(tip_time, day)::DATE AS a_date, epoch(coalesce(tip_time, day))::BIGINT AS epoch_seconds
FROM read
