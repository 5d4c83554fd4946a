SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder, field_name, json_type,
       count(*) AS line_count, min(file_path) AS first_file,
       field_name IN ('ts', 'page', 'userId', 'firstName', 'lastName', 'gender', 'level',
                      'itemInSession', 'sessionId', 'status', 'artist', 'location', 'userAgent',
                      'song', 'length') AS declared
FROM json_fields
WHERE dataset = 'activity'
GROUP BY 1, 2, 3
