SELECT *
FROM user_figures
WHERE new_review_count + friend_count + elite_years_count + total_tips IS NOT NULL
