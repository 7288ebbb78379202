SELECT DISTINCT user_id, year FROM elite_years
