SELECT DISTINCT * EXCLUDE (ts) FROM play_times
