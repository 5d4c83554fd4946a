-- The sorted durations whose quantiles approx_session_quantiles estimates.
SELECT year(start) AS year, month(start) AS month, list(duration ORDER BY duration) AS durations
FROM (
    SELECT min(event_time) AS start, max(ts) - min(ts) AS duration
    FROM log_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id
)
GROUP BY 1, 2
