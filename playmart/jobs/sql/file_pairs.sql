-- The songplay fact of the JSON files, without its id.
SELECT strftime(event_time, '%H:%M:%S') AS start_time, user_id, level, song_id, artist_id,
       TRY_CAST(sessionId AS INT) AS session_id, location, userAgent AS user_agent,
       year(event_time)::INT AS year, month(event_time)::INT AS month
FROM file_events JOIN catalog_records ON artist = artist_name
WHERE page = 'NextSong'
