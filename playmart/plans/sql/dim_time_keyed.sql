SELECT DISTINCT event_time, hour(event_time)::INT AS hour, day(event_time)::INT AS day,
       week(event_time)::INT AS week, month(event_time)::INT AS month,
       year(event_time)::INT AS year, (dayofweek(event_time) + 1)::INT AS week_day
FROM log_plays
WHERE ts IS NOT NULL
