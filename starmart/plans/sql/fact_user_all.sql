SELECT user_id, name, average_stars, existing_review_count, member_since,
       coalesce(new_review_count, 0) AS new_review_count,
       coalesce(friend_count, 0) AS friend_count,
       coalesce(elite_years_count, 0) AS elite_years_count,
       coalesce(total_tips, 0) AS total_tips
FROM user_figures
