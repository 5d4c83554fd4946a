SELECT ts, make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS logged_time, event_time
FROM log_events
