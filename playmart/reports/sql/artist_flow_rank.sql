WITH RECURSIVE steps AS (
    SELECT artist,
           lead(artist) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist) AS target
    FROM (SELECT DISTINCT user_id, session_id, ts, artist FROM log_plays)
    WHERE COLUMNS(*) IS NOT NULL
),
edges AS (
    SELECT artist, target, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM steps
    WHERE artist <> target
    GROUP BY 1, 2
),
nodes AS (
    SELECT artist, count(*) OVER () AS n, artist NOT IN (SELECT artist FROM edges) AS is_end
    FROM steps
    GROUP BY 1
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, artist, n, is_end,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_end, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target AS artist, sum(score * share) AS received
        FROM ranks JOIN edges USING (artist)
        GROUP BY 1
    ) USING (artist)
    WHERE iteration < 20
)
SELECT artist, score,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE target = r.artist) AS in_weight
FROM ranks r
WHERE iteration = 20
