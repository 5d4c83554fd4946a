SELECT song_id, min(title) AS title, min(artist_id) AS artist_id,
       bool_or(EXISTS (SELECT 1 FROM log_plays WHERE artist = artist_name)) AS artist_played
FROM song_catalog
WHERE song_id IS NOT NULL
GROUP BY song_id
HAVING NOT bool_or(EXISTS (
    SELECT 1 FROM log_plays WHERE artist = artist_name AND song = title AND length = duration
))
