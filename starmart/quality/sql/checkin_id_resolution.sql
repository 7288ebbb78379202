WITH fits AS (
    SELECT raw_id, business_id, cut::INT AS prefix_length
    FROM (SELECT business_id AS raw_id, unnest(range(length(business_id))) AS cut FROM checkins)
    JOIN businesses ON business_id = substr(raw_id, cut + 1)
    QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY cut <> 2, cut) = 1
),
real_times AS (
    SELECT DISTINCT business_id AS raw_id, try_strptime(trim(piece, ' '), '%Y-%m-%d %H:%M:%S') AS checkin_time
    FROM checkins, unnest(string_split(date, ',')) AS pieces (piece)
    WHERE strftime(checkin_time, '%Y-%m-%d %H:%M:%S') = trim(piece, ' ') AND year(checkin_time) > 0
)
SELECT raw_id, business_id, prefix_length,
       CASE WHEN prefix_length = 2 THEN 'expected' WHEN prefix_length IS NULL THEN 'unmatched' ELSE 'recovered' END AS status,
       (SELECT count(*) FROM real_times t WHERE t.raw_id = c.raw_id) AS total_checkins
FROM (SELECT DISTINCT business_id AS raw_id FROM checkins) c
LEFT JOIN fits USING (raw_id)
