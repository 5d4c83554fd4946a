WITH marked AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS opens
    FROM log_plays
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
GROUP BY user_id, session
