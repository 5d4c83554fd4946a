SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id))::INT AS position,
       song_id, plays,
       (plays / sum(plays) OVER (PARTITION BY location))
           / (sum(plays) OVER (PARTITION BY song_id) / sum(plays) OVER ()) AS lift
FROM (
    SELECT location, song_id, count(*) AS plays
    FROM track_plays
    WHERE song_id IS NOT NULL AND location <> ''
    GROUP BY ALL
)
QUALIFY position <= 5
