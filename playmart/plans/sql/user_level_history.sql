WITH levels AS (
    SELECT user_id, ts, max(level) AS level
    FROM log_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY 1, 2
),
changes AS (
    SELECT * FROM levels
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER w)::INT AS version, level, ts AS valid_from_ts,
       lead(ts) OVER w AS valid_to_ts, lead(ts) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY ts)
