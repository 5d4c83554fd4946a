WITH once AS (
    SELECT DISTINCT user_id, session_id, ts, artist, song, length
    FROM log_plays
    WHERE ts IS NOT NULL
)
SELECT p.artist, p.song, count(*) AS judged_plays,
       count(*) FILTER ((n.ts - p.ts) / 1000 < p.length / 2) AS skips,
       skips / judged_plays AS skip_rate
FROM once p
ASOF JOIN once n ON p.user_id = n.user_id AND p.session_id = n.session_id AND p.ts < n.ts
WHERE p.artist IS NOT NULL AND p.song IS NOT NULL AND isfinite(p.length) AND p.length > 0
GROUP BY 1, 2
