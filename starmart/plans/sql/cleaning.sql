-- Businesses without a null column, each once.
complete_businesses AS (
    SELECT DISTINCT * FROM businesses WHERE COLUMNS(*) IS NOT NULL
)

-- Complete businesses under each of their categories.
listings AS (
    SELECT DISTINCT b.*, trim(piece, ' ') AS category_name
    FROM complete_businesses b, unnest(string_split(categories, ',')) AS pieces (piece)
    WHERE trim(piece, ' ') <> 'None'
)

-- Businesses that the warehouse keeps, under their main category and with their surrogate id.
kept AS (
    SELECT *, row_number() OVER (ORDER BY business_id) AS business_key
    FROM (SELECT * EXCLUDE (category_name), min(category_name) AS category_name FROM listings GROUP BY ALL)
)

-- The rows of the rating dimension.
rating_rows AS (
    SELECT row_number() OVER (ORDER BY business_id, category_name) AS rating_id,
           business_id, name, stars, review_count
    FROM listings
)

-- Each review once, with its day.
unique_reviews AS (
    SELECT DISTINCT *, date::DATE AS a_date FROM reviews
)

-- Every tip row with its time, which is null unless the date is exactly a real time.
timed_tips AS (
    SELECT * EXCLUDE (parsed),
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = date AND year(parsed) > 0 THEN parsed END AS tip_time
    FROM (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS parsed FROM tips)
)

-- One tip per business and user.
chosen_tips AS (
    SELECT business_id, user_id, compliment_count, text, tip_time AS date
    FROM timed_tips
    QUALIFY row_number() OVER (
        PARTITION BY business_id, user_id
        ORDER BY text NULLS LAST, tip_time NULLS LAST, compliment_count NULLS LAST
    ) = 1
)

-- The longest check-in list of each business.
chosen_checkins AS (
    SELECT *
    FROM (
        SELECT substr(business_id, 3, 99) AS business_id, len(string_split(date, ','))::INT AS total_checkin, date
        FROM checkins
    )
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY total_checkin DESC NULLS LAST, date) = 1
)

-- Each real time in a business's check-in lists once.
visits AS (
    SELECT DISTINCT substr(business_id, 3, 99) AS business_id,
           try_strptime(trim(piece, ' '), '%Y-%m-%d %H:%M:%S') AS checkin_time
    FROM checkins, unnest(string_split(date, ',')) AS pieces (piece)
    WHERE strftime(checkin_time, '%Y-%m-%d %H:%M:%S') = trim(piece, ' ') AND year(checkin_time) > 0
)

-- Each calendar row that names a real day once.
real_days AS (
    SELECT DISTINCT parsed::DATE AS a_date, * EXCLUDE (a_date, parsed)
    FROM (SELECT *, try_strptime(a_date, '%Y-%m-%d') AS parsed FROM calendar_days) c
    WHERE strftime(parsed, '%Y-%m-%d') = c.a_date AND year(parsed) > 0
)

-- Every profile with its activity counts, which are null where a source does not know the user.
user_figures AS (
    SELECT DISTINCT user_id, name, average_stars, review_count AS existing_review_count, member_since,
           new_review_count, friend_count, elite_years_count, total_tips
    FROM user_profiles
    LEFT JOIN (SELECT user_id, count(DISTINCT review_id) AS new_review_count FROM reviews GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(DISTINCT friend_id) AS friend_count FROM friendships GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(DISTINCT year) AS elite_years_count FROM elite_years GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(text) AS total_tips FROM chosen_tips GROUP BY ALL) USING (user_id)
)

-- Each two friends, in both directions.
mutual_links AS (
    SELECT user_id, friend_id FROM friendships WHERE user_id <> friend_id
    UNION
    SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id
)

-- Every id in the friend lists.
network_users AS (
    SELECT user_id FROM friendships UNION SELECT friend_id FROM friendships WHERE friend_id IS NOT NULL
)

-- Every delivered line, with its fields if it is a JSON object.
line_records AS (
    SELECT *, record ->> 'business_id' AS business_id, record ->> 'name' AS name,
           record ->> 'address' AS address, record ->> 'city' AS city, record ->> 'state' AS state,
           record ->> 'postal_code' AS postal_code,
           try_cast((record -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((record -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((record -> 'stars')::VARCHAR AS DOUBLE) AS stars,
           try_cast((record -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
           record ->> 'categories' AS categories
    FROM (
        SELECT *, CASE WHEN regexp_matches(line, '^\s*\{') THEN try_cast(line AS JSON) END AS record
        FROM business_lines
    )
)

-- The reviews once all changes are applied.
changed_reviews AS (
    SELECT review_id, business_id, user_id, date, text, stars
    FROM unique_reviews ANTI JOIN review_changes USING (review_id)
    UNION ALL
    SELECT review_id, business_id, user_id, date, text, stars
    FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
)

-- Each weekday of each business with hours; opens and closes are minutes, null if the text is unreadable.
opening_days AS (
    SELECT business_id, weekday, listed, opens, ends + if(ends <= opens, 1440, 0) AS closes
    FROM (
        SELECT *, try_cast(string_split_regex(listed, '[:-]') AS INT[]) AS n,
               regexp_full_match(listed, '\d\d?:\d\d?-\d\d?:\d\d?')
                   AND n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60 AS readable,
               CASE WHEN readable THEN n[1] * 60 + n[2] END AS opens,
               CASE WHEN readable THEN n[3] * 60 + n[4] END AS ends
        FROM (
            SELECT business_id, unnest(range(1, 8)) AS weekday, unnest([
                       hours.monday, hours.tuesday, hours.wednesday, hours.thursday, hours.friday,
                       hours.saturday, hours.sunday
                   ]) AS listed
            FROM (SELECT DISTINCT business_id, hours FROM businesses WHERE hours IS NOT NULL)
        )
    )
)
