SELECT review_id, r.a_date, c.a_date IS NOT NULL AS in_calendar,
       day_abbrev, is_workday, is_holiday, fiscal_quarter, fiscal_year_full
FROM unique_reviews r
LEFT JOIN real_days c ON c.a_date = r.a_date
