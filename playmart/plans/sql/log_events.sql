-- The log with the warehouse clock, the user id as a number, and the star's names.
SELECT ts,
       make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) + INTERVAL 5 HOUR AS event_time,
       page,
       CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(userId AS INT) END
           AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level,
       itemInSession AS item_in_session, sessionId AS session_id, status,
       artist, location, userAgent AS user_agent, song, length, file_date
FROM activity_log
