SELECT ts, user_id, artist, song, song_id, artist_id FROM artist_pairs
