SELECT year(event_time)::INT AS year, month(event_time)::INT AS month, u.song_id,
       count(*) AS repaired_plays
FROM track_plays p
JOIN (
    SELECT artist_name, title, duration, min(song_id) AS song_id FROM catalog_updates GROUP BY ALL
) u ON p.artist = u.artist_name AND p.song = u.title AND p.length = u.duration
WHERE p.song_id IS NULL AND u.song_id IS NOT NULL
GROUP BY 1, 2, 3
