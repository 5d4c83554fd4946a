SELECT file_path,
       max(as_bigint) FILTER (field_name = 'ts') AS ts,
       max(as_text) FILTER (field_name = 'page') AS page,
       max(as_text) FILTER (field_name = 'userId') AS userId,
       max(as_text) FILTER (field_name = 'firstName') AS firstName,
       max(as_text) FILTER (field_name = 'lastName') AS lastName,
       max(as_text) FILTER (field_name = 'gender') AS gender,
       max(as_text) FILTER (field_name = 'level') AS level,
       max(as_bigint) FILTER (field_name = 'itemInSession') AS itemInSession,
       max(as_bigint) FILTER (field_name = 'sessionId') AS sessionId,
       max(as_bigint) FILTER (field_name = 'status') AS status,
       max(as_text) FILTER (field_name = 'artist') AS artist,
       max(as_text) FILTER (field_name = 'location') AS location,
       max(as_text) FILTER (field_name = 'userAgent') AS userAgent,
       max(as_text) FILTER (field_name = 'song') AS song,
       max(as_double) FILTER (field_name = 'length') AS length
FROM json_lines LEFT JOIN json_fields USING (dataset, file_path, line_no)
WHERE dataset = 'activity'
GROUP BY file_path, line_no
