SELECT level, (dayofweek(event_time) + 1)::INT AS week_day, hour(event_time)::INT AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM log_plays
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
