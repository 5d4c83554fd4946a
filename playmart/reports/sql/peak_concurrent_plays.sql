WITH occupied AS (
    SELECT event_time + to_seconds(elapsed) AS moment, count(*) AS playing
    FROM (
        SELECT event_time, unnest(range(ceil(length)::INT)) AS elapsed
        FROM log_plays
        WHERE ts IS NOT NULL AND length > 0 AND length <= 86400
    )
    GROUP BY 1
)
SELECT moment::DATE AS play_date, playing AS peak_plays, strftime(moment, '%H:%M:%S') AS peak_time
FROM occupied
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY playing DESC, moment) = 1
