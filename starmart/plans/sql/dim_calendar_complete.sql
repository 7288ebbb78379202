WITH span AS (
    SELECT unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE AS a_date FROM reviews
)
SELECT *, false AS is_derived FROM real_days
UNION ALL
SELECT a_date, NULL, NULL, NULL,
       rpad(upper(dayname(a_date)), 9, ' '), dayname(a_date), lower(dayname(a_date)), upper(strftime(a_date, '%a')),
       if(isodow(a_date) < 6, 'Y', 'N'), if(isodow(a_date) < 6, 'Y', 'N'),
       isodow(a_date), strftime(a_date, '%d'), strftime(a_date, '%j'), (day(a_date) + 6) // 7,
       rpad(upper(monthname(a_date)), 9, ' '), upper(strftime(a_date, '%b')), strftime(a_date, '%m'),
       quarter(a_date), strftime(a_date, '%y'), year(a_date),
       quarter(a_date) % 4 + 1, strftime(a_date + INTERVAL 3 MONTH, '%y'), year(a_date + INTERVAL 3 MONTH),
       a_date + 1, a_date + 7, (a_date + INTERVAL 1 MONTH)::DATE, (a_date + INTERVAL 3 MONTH)::DATE,
       (a_date + INTERVAL 1 YEAR)::DATE, true
FROM span ANTI JOIN real_days USING (a_date)
