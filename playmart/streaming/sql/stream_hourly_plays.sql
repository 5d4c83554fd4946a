SELECT date_trunc('hour', event_time) AS hour_start, level, count(*) AS plays,
       sum(if(isfinite(length) AND length > 0, length, 0)) AS track_seconds
FROM log_plays
WHERE ts IS NOT NULL
GROUP BY 1, 2
