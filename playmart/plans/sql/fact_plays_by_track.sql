SELECT ts, strftime(event_time, '%H:%M:%S') AS start_time, user_id, level, song_id, artist_id,
       TRY_CAST(session_id AS INT) AS session_id, location, user_agent,
       year(event_time)::INT AS year, month(event_time)::INT AS month
FROM track_plays
