SELECT * FROM log_events WHERE page = 'NextSong'
