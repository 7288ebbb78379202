SELECT * FROM real_days
