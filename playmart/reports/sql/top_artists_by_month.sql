SELECT year, month, level,
       (row_number() OVER (PARTITION BY year, month, level ORDER BY plays DESC, artist))::INT
           AS position,
       artist, plays, listeners, plays / sum(plays) OVER (PARTITION BY year, month, level) AS share
FROM (
    SELECT year(event_time)::INT AS year, month(event_time)::INT AS month, level, artist,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM log_plays
    WHERE ts IS NOT NULL AND level IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
