WITH declared (dataset, kind, names) AS (
    VALUES
        ('activity', 'bigint', ['ts', 'itemInSession', 'sessionId', 'status']),
        ('activity', 'double', ['length']),
        ('activity', 'string', ['page', 'userId', 'firstName', 'lastName', 'gender', 'level',
                                'artist', 'location', 'userAgent', 'song']),
        ('catalog', 'bigint', ['year']),
        ('catalog', 'double', ['duration', 'artist_longitude', 'artist_latitude']),
        ('catalog', 'string', ['song_id', 'title', 'artist_id', 'artist_name', 'artist_location'])
),
faults AS (
    SELECT dataset, file_path, line_no,
           string_agg(field_name, ',' ORDER BY field_name) AS bad_fields
    FROM json_fields
    JOIN (SELECT dataset, kind, unnest(names) AS field_name FROM declared)
        USING (dataset, field_name)
    WHERE json_type <> 'null' AND CASE kind
        WHEN 'bigint' THEN NOT fits_bigint
        WHEN 'double' THEN json_type NOT IN ('integer', 'float')
        ELSE json_type IN ('array', 'object')
    END
    GROUP BY 1, 2, 3
)
SELECT dataset, file_path, line_no, if(doc IS NULL, 'malformed', 'wrong_type') AS reason,
       bad_fields, raw_line
FROM json_lines LEFT JOIN faults USING (dataset, file_path, line_no)
WHERE doc IS NULL OR bad_fields IS NOT NULL
