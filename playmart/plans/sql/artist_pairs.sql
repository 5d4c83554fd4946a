-- Each play with every catalog record of its artist.
SELECT p.*, c.song_id, c.artist_id,
       year(event_time)::INT AS year, month(event_time)::INT AS month
FROM log_plays p JOIN song_catalog c ON p.artist = c.artist_name
