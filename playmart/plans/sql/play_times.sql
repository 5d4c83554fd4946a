-- Each play with the fields of the time dimension.
SELECT ts,
       strftime(event_time, '%H:%M:%S') AS start_time,
       strftime(event_time, '%-I') AS hour,
       strftime(event_time, '%-d') AS day,
       week(event_time)::INT AS week,
       month(event_time)::INT AS month,
       year(event_time)::INT AS year,
       (dayofweek(event_time) + 1)::INT AS week_day
FROM log_plays
