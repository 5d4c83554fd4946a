SELECT file_path,
       max(as_text) FILTER (field_name = 'song_id') AS song_id,
       max(as_text) FILTER (field_name = 'title') AS title,
       max(as_text) FILTER (field_name = 'artist_id') AS artist_id,
       max(as_bigint) FILTER (field_name = 'year') AS year,
       max(as_double) FILTER (field_name = 'duration') AS duration,
       max(as_text) FILTER (field_name = 'artist_name') AS artist_name,
       max(as_text) FILTER (field_name = 'artist_location') AS artist_location,
       max(as_double) FILTER (field_name = 'artist_longitude') AS artist_longitude,
       max(as_double) FILTER (field_name = 'artist_latitude') AS artist_latitude
FROM json_lines LEFT JOIN json_fields USING (dataset, file_path, line_no)
WHERE dataset = 'catalog'
GROUP BY file_path, line_no
