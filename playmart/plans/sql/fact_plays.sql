-- Without songplay_id, whose values are up to the run.
SELECT strftime(event_time, '%H:%M:%S') AS start_time, user_id, level, song_id, artist_id,
       TRY_CAST(session_id AS INT) AS session_id, location, user_agent, year, month
FROM artist_pairs
