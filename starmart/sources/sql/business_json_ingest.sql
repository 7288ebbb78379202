WITH classified AS (
    SELECT line_id,
           CASE WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
                WHEN record IS NULL THEN 'malformed'
                WHEN business_id IS NULL THEN 'no_id'
                ELSE 'ok' END AS status
    FROM line_records
)
SELECT c.line_id, status, business_id, name, address, city, state, postal_code, latitude, longitude,
       stars, review_count, categories,
       record ->> '$.hours.monday' AS monday, record ->> '$.hours.tuesday' AS tuesday,
       record ->> '$.hours.wednesday' AS wednesday, record ->> '$.hours.thursday' AS thursday,
       record ->> '$.hours.friday' AS friday, record ->> '$.hours.saturday' AS saturday,
       record ->> '$.hours.sunday' AS sunday
FROM classified c
LEFT JOIN line_records r ON r.line_id = c.line_id AND status = 'ok'
