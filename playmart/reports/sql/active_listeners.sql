WITH user_days AS (
    SELECT DISTINCT user_id, event_time::DATE AS day,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM log_plays
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT play_date,
       count(DISTINCT user_id) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM user_days)
JOIN user_days ON day BETWEEN play_date - 27 AND play_date
GROUP BY 1
