SELECT user_id, first_name, last_name, gender, level, ts AS last_ts
FROM log_events
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, item_in_session DESC NULLS LAST, level DESC NULLS LAST,
             last_name DESC NULLS LAST, first_name DESC NULLS LAST, gender DESC NULLS LAST
) = 1
