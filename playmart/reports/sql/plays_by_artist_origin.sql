SELECT (floor(origin[1] / 10) * 10)::INT AS cell_latitude,
       (floor(origin[2] / 10) * 10)::INT AS cell_longitude,
       count(*) AS plays, count(DISTINCT artist) AS artists
FROM log_plays
JOIN (
    SELECT artist_name, title, duration,
           min([artist_latitude, artist_longitude])
               FILTER (abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180) AS origin
    FROM song_catalog
    GROUP BY 1, 2, 3
) ON artist = artist_name AND song = title AND length = duration
GROUP BY 1, 2
