SELECT business_id, count(opens)::INT AS open_days, (count(listed) - count(opens))::INT AS unreadable_days,
       (count(*) FILTER (closes > 1440))::INT AS overnight_days,
       coalesce(sum(closes - opens), 0)::INT AS weekly_minutes
FROM opening_days
GROUP BY business_id
