WITH chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INT
               AS position,
           song_id, count(*) AS plays
    FROM (SELECT date_trunc('week', event_time)::DATE AS week_start, song_id FROM track_plays)
    WHERE week_start IS NOT NULL AND song_id IS NOT NULL
    GROUP BY week_start, song_id
    QUALIFY position <= 40
)
SELECT c.*, max(e.position) FILTER (e.week_start = c.week_start - 7) AS previous_position,
       count(*)::INT AS weeks_on_chart
FROM chart c JOIN chart e ON e.song_id = c.song_id AND e.week_start <= c.week_start
GROUP BY ALL
