SELECT field_name, raw_value,
       CASE
           WHEN trim(raw_value, ' ') = '' THEN 'empty'
           WHEN NOT regexp_full_match(trim(raw_value, ' '), '[+-]?[0-9]+') THEN 'not_integer'
           WHEN TRY_CAST(raw_value AS INT) IS NULL THEN 'out_of_range'
       END AS reason,
       count(*) AS row_count, count(*) FILTER (page = 'NextSong') AS play_count
FROM (
    SELECT page, unnest(['userId', 'sessionId', 'itemInSession', 'status']) AS field_name,
           unnest([userId, sessionId::VARCHAR, itemInSession::VARCHAR, status::VARCHAR])
               AS raw_value
    FROM activity_log
)
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
GROUP BY 1, 2, 3
