SELECT artist_name AS artist, song_id, artist_id FROM song_catalog WHERE artist_name IS NOT NULL
