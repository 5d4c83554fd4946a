-- Each play with the song of its exact track, or with nulls.
SELECT p.*, c.song_id, c.artist_id
FROM log_plays p
LEFT JOIN (
    SELECT *
    FROM song_catalog
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_name, title, duration ORDER BY song_id, artist_id NULLS LAST
    ) = 1
) c ON p.artist = c.artist_name AND p.song = c.title AND p.length = c.duration
