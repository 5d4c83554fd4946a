SELECT file_date, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS new_records,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (delay > 0) AS late_rows,
       max(delay)::INT AS max_delay_days,
       count(*) FILTER (ts IS NULL) AS undated_rows
FROM (
    SELECT file_date, ts, file_date - make_timestamp(ts * 1000)::DATE AS delay,
           row_number() OVER (
               PARTITION BY ts, page, userId, firstName, lastName, gender, level, itemInSession,
                            sessionId, status, artist, location, userAgent, song, length
               ORDER BY file_date
           ) AS copy_no
    FROM activity_log
)
GROUP BY 1
