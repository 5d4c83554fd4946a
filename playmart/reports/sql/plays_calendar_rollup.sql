SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners,
       sum(if(isfinite(length) AND length > 0, length, 0)) AS track_seconds
FROM (
    SELECT *, year(event_time)::INT AS year, month(event_time)::INT AS month,
           day(event_time)::INT AS day
    FROM log_plays
    WHERE ts IS NOT NULL
)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
