SELECT userId,
       CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(userId AS INT) END
           AS user_id,
       sessionId, TRY_CAST(sessionId AS INT) AS session_id,
       itemInSession, TRY_CAST(itemInSession AS INT) AS item_in_session,
       status, TRY_CAST(status AS INT) AS status_code
FROM activity_log
