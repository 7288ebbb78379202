WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM (SELECT DISTINCT user_id, year(member_since)::INT AS cohort_year FROM user_profiles)
), activity AS (
    SELECT user_id, year(date) AS year FROM reviews UNION SELECT user_id, year(tip_time) FROM timed_tips
)
SELECT cohort_year, (year - cohort_year)::INT AS years_since, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM cohorts JOIN activity USING (user_id)
WHERE year >= cohort_year
GROUP BY cohort_year, year, cohort_size
