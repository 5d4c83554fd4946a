SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS position, song_id,
       min(song) AS title, min(artist) AS artist_name,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM track_plays
WHERE song_id IS NOT NULL
GROUP BY song_id
QUALIFY position <= 100
