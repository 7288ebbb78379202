WITH verdicts AS (
    SELECT a_date,
           ltrim(day_of_week, '0') = isodow(a_date)::VARCHAR AS day_of_week,
           ltrim(day_of_month, '0') = day(a_date)::VARCHAR AS day_of_month,
           ltrim(day_of_year, '0') = dayofyear(a_date)::VARCHAR AS day_of_year,
           ltrim(month_number, '0') = month(a_date)::VARCHAR AS month_number,
           ltrim(quarter, '0') = quarter(a_date)::VARCHAR AS quarter,
           ltrim(year_full, '0') = year(a_date)::VARCHAR AS year_full,
           ltrim(fiscal_quarter, '0') = ['2', '3', '4', '1'][quarter(a_date)] AS fiscal_quarter,
           ltrim(fiscal_year_full, '0') = (year(a_date) + (month(a_date) >= 10)::INT)::VARCHAR AS fiscal_year_full,
           ltrim(tomorrow, '0') = (a_date + 1)::VARCHAR AS tomorrow,
           ltrim(one_week_later, '0') = (a_date + 7)::VARCHAR AS one_week_later,
           ltrim(one_month_later, '0') = (a_date + INTERVAL 1 MONTH)::DATE::VARCHAR AS one_month_later,
           ltrim(three_months_later, '0') = (a_date + INTERVAL 3 MONTH)::DATE::VARCHAR AS three_months_later,
           ltrim(one_year_later, '0') = (a_date + INTERVAL 1 YEAR)::DATE::VARCHAR AS one_year_later
    FROM real_days
)
SELECT column_name, count(*) AS day_count, count(*) - count(is_right) AS null_days,
       count(*) FILTER (NOT is_right) AS wrong_days, min(a_date) FILTER (NOT is_right) AS first_wrong_day
FROM verdicts UNPIVOT INCLUDE NULLS (is_right FOR column_name IN (COLUMNS(* EXCLUDE (a_date))))
GROUP BY column_name
