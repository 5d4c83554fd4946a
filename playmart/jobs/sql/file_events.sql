-- The records of the log's JSON files with the warehouse clock and the user id as a number.
SELECT *,
       make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) + INTERVAL 5 HOUR AS event_time,
       CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(userId AS INT) END
           AS user_id
FROM activity_records
