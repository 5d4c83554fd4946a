SELECT * EXCLUDE (file_date) FROM log_events
