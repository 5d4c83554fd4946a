WITH changes AS (
    SELECT user_id, ts
    FROM (
        SELECT user_id, ts, max(level) AS level
        FROM log_events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
        GROUP BY 1, 2
    )
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT event_time, user_id,
       (SELECT nullif(count(*), 0)::INT FROM changes c WHERE c.user_id = p.user_id AND c.ts <= p.ts)
           AS level_version,
       song_id, artist_id, session_id, length
FROM track_plays p
