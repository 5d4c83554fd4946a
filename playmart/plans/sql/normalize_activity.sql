SELECT * EXCLUDE (ts, file_date) REPLACE (
    TRY_CAST(item_in_session AS INT) AS item_in_session,
    TRY_CAST(session_id AS INT) AS session_id,
    TRY_CAST(status AS INT) AS status
)
FROM log_events
