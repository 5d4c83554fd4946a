SELECT ts, floor(ts / 1000)::BIGINT AS epoch_seconds,
       make_timestamp(epoch_seconds * 1000000) AS logged_time
FROM activity_log
