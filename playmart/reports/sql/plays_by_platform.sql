SELECT *, plays / sum(plays) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT year(event_time)::INT AS year, month(event_time)::INT AS month,
           coalesce(
               nullif(trim(regexp_extract(user_agent, '^[^(]*\(([^;)]*)[;)]', 1), ' '), ''),
               'unknown'
           ) AS platform,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM log_plays
    WHERE ts IS NOT NULL
    GROUP BY 1, 2, 3
)
