SELECT business_id, user_id, compliment_count, text, date FROM chosen_tips
