-- The columns of listener_segments that aren't learned.
SELECT user_id, avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening
FROM (SELECT user_id, hour(event_time) // 6 AS part FROM log_plays)
WHERE user_id IS NOT NULL AND part IS NOT NULL
GROUP BY 1
