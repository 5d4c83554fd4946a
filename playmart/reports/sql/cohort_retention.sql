WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM log_plays
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
