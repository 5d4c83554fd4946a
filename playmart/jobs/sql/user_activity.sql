-- The rows of all users, of which sample_listeners returns about a tenth.
SELECT user_id, count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS plays
FROM log_events
WHERE user_id IS NOT NULL
GROUP BY 1
