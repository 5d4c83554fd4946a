SELECT event_time::DATE AS event_date, page, count(status) AS requests,
       count(*) FILTER (status >= 400) AS errors, errors / nullif(requests, 0) AS error_rate,
       count(DISTINCT user_id) FILTER (status >= 400) AS affected_users
FROM log_events
WHERE ts IS NOT NULL
GROUP BY 1, 2
