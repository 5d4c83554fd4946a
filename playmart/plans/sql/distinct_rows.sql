SELECT DISTINCT * FROM song_catalog
