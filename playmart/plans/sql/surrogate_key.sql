-- Without play_id, whose values are up to the run.
SELECT ts, user_id, session_id, artist, song, length FROM log_plays
