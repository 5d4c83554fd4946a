WITH known AS (
    SELECT *, event_time::DATE AS day FROM log_plays WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
streaks AS (
    SELECT user_id, count(DISTINCT day) AS days
    FROM (
        SELECT user_id, day,
               day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
        FROM known
    )
    GROUP BY user_id, run
),
favourites AS (
    SELECT user_id, artist AS top_artist FROM known WHERE artist IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days,
       longest_streak, count(*) AS plays,
       sum(if(isfinite(length) AND length > 0, length, 0)) AS track_seconds,
       count(DISTINCT artist) AS artists, top_artist
FROM known
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY 1) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, longest_streak, top_artist
