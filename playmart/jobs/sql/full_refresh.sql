SELECT 'songs' AS table_name, NULL::INT AS year, NULL::INT AS month, count(*) AS row_count
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records)
UNION ALL
SELECT 'artists', NULL, NULL, count(*)
FROM (SELECT DISTINCT COLUMNS('^artist_') FROM catalog_records)
UNION ALL
SELECT 'users', NULL, NULL, count(*)
FROM (SELECT DISTINCT user_id, firstName, lastName, gender, level FROM file_events)
UNION ALL
SELECT 'time', year(event_time)::INT, month(event_time)::INT, count(*)
FROM (SELECT DISTINCT event_time FROM file_events WHERE page = 'NextSong')
GROUP BY 2, 3
UNION ALL
SELECT 'songplay', year, month, count(*) FROM file_pairs GROUP BY 2, 3
