-- The dimensions come from the same inputs as the fact, so only a null id can be an orphan.
SELECT 'repeated_song_id' AS check_name, count(song_id) AS violations
FROM (
    SELECT song_id FROM song_catalog GROUP BY 1
    HAVING count(DISTINCT (title, artist_id, year, duration)) > 1
)
UNION ALL
SELECT 'repeated_artist_id', count(artist_id)
FROM (
    SELECT artist_id FROM song_catalog GROUP BY 1
    HAVING count(DISTINCT (artist_name, artist_location, artist_longitude, artist_latitude)) > 1
)
UNION ALL
SELECT 'repeated_user_id', count(user_id)
FROM (
    SELECT user_id FROM log_events GROUP BY 1
    HAVING count(DISTINCT (first_name, last_name, gender, level)) > 1
)
UNION ALL
SELECT 'orphan_song_id', count(*) FROM artist_pairs WHERE song_id IS NULL
UNION ALL
SELECT 'orphan_artist_id', count(*) FROM artist_pairs WHERE artist_id IS NULL
UNION ALL
SELECT 'orphan_user_id', count(*) FROM artist_pairs WHERE user_id IS NULL
UNION ALL
SELECT 'unmatched_plays', count(*) FROM log_plays ANTI JOIN song_catalog ON artist = artist_name
UNION ALL
SELECT 'shared_artist_name', count(artist_name)
FROM (SELECT artist_name FROM song_catalog GROUP BY 1 HAVING count(DISTINCT artist_id) > 1)
