WITH started AS (
    SELECT user_id, min(ts) AS first_free_ts
    FROM log_plays
    WHERE level = 'free' AND ts IS NOT NULL AND user_id IS NOT NULL
    GROUP BY 1
),
offered AS (
    SELECT *, (
        SELECT min(ts) FROM log_events e
        WHERE e.user_id = u.user_id AND page = 'Upgrade' AND ts >= first_free_ts
    ) AS offer_ts
    FROM started u
),
paying AS (
    SELECT *, (
        SELECT min(ts) FROM log_plays p
        WHERE p.user_id = u.user_id AND level = 'paid' AND ts >= offer_ts
    ) AS first_paid_ts
    FROM offered u
)
SELECT *, (
    SELECT count(ts) FROM log_plays p
    WHERE p.user_id = u.user_id AND level = 'free' AND (ts < first_paid_ts OR first_paid_ts IS NULL)
) AS free_plays_before
FROM paying u
