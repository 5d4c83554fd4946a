WITH c AS (
    SELECT * FROM catalog_records WHERE regexp_full_match(file_path, 'song-data/A/A/A/[^/]*\.json')
),
a AS (
    SELECT * FROM file_events WHERE regexp_full_match(file_path, 'log-data/2018/11/[^/]*\.json')
)
SELECT 'catalog_records' AS item, count(*) AS row_count FROM c
UNION ALL
SELECT 'activity_records', count(*) FROM a
UNION ALL
SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM c)
UNION ALL
SELECT 'artists', count(*) FROM (SELECT DISTINCT COLUMNS('^artist_') FROM c)
UNION ALL
SELECT 'users', count(*) FROM (SELECT DISTINCT user_id, firstName, lastName, gender, level FROM a)
UNION ALL
SELECT 'time', count(*) FROM (SELECT DISTINCT event_time FROM a WHERE page = 'NextSong')
UNION ALL
SELECT 'songplay', count(*) FROM a JOIN c ON artist = artist_name WHERE page = 'NextSong'
