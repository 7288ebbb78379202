WITH names AS (
    SELECT unnest([
        'businesses', 'checkins', 'tips', 'calendar_days', 'user_profiles', 'friendships', 'elite_years', 'reviews'
    ]) AS table_name
), per_key (table_name, size, variants) AS (
    SELECT 'businesses', count(*), count(DISTINCT t) FROM businesses t GROUP BY business_id
    UNION ALL SELECT 'checkins', count(*), count(DISTINCT t) FROM checkins t GROUP BY substr(business_id, 3, 99)
    UNION ALL SELECT 'tips', count(*), count(DISTINCT t) FROM tips t GROUP BY business_id, user_id
    UNION ALL SELECT 'calendar_days', count(*), count(DISTINCT t) FROM calendar_days t GROUP BY a_date
    UNION ALL SELECT 'user_profiles', count(*), count(DISTINCT t) FROM user_profiles t GROUP BY user_id
    UNION ALL SELECT 'friendships', count(*), count(DISTINCT t) FROM friendships t GROUP BY user_id, friend_id
    UNION ALL SELECT 'elite_years', count(*), count(DISTINCT t) FROM elite_years t GROUP BY user_id, year
    UNION ALL SELECT 'reviews', count(*), count(DISTINCT t) FROM reviews t GROUP BY review_id
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count, coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       count(size) AS distinct_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(size), 0) AS max_rows_per_key
FROM names LEFT JOIN per_key USING (table_name)
GROUP BY table_name
