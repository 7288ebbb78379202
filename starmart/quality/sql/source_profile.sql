WITH records AS (
    SELECT 'businesses' AS table_name, to_json(t) AS record FROM businesses t
    UNION ALL SELECT 'checkins', to_json(t) FROM checkins t
    UNION ALL SELECT 'tips', to_json(t) FROM tips t
    UNION ALL SELECT 'calendar_days', to_json(t) FROM calendar_days t
    UNION ALL SELECT 'user_profiles', to_json(t) FROM user_profiles t
    UNION ALL SELECT 'friendships', to_json(t) FROM friendships t
    UNION ALL SELECT 'elite_years', to_json(t) FROM elite_years t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
), cells AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, record, record ->> column_name AS value
    FROM information_schema.columns
    LEFT JOIN records USING (table_name)
    WHERE table_name IN (
        'businesses', 'checkins', 'tips', 'calendar_days', 'user_profiles', 'friendships', 'elite_years', 'reviews'
    )
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length,
       CASE WHEN is_text THEN count(*) FILTER (length(value) > 4000) END AS too_long
FROM cells
GROUP BY table_name, column_name, is_text
