SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song_id))::INT
           AS position,
       song_id, count(*) AS plays
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           song_id
    FROM track_plays
    WHERE ts IS NOT NULL AND song_id IS NOT NULL
)
GROUP BY window_start, song_id
QUALIFY position <= 10
