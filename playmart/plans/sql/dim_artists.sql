SELECT DISTINCT artist_id, artist_name, artist_location, artist_longitude, artist_latitude
FROM song_catalog
