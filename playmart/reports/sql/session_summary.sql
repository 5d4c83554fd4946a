SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM log_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
