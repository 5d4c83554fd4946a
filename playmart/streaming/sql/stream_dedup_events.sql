SELECT (make_timestamp(ts * 1000) + INTERVAL 5 HOUR)::DATE AS event_date, page,
       count(*) AS event_count
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM activity_log)
GROUP BY 1, 2
