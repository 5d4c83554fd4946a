-- The columns of predict_lapse that aren't learned.
SELECT user_id, count(*) FILTER (month = '2018-12') AS december_plays,
       count(*) FILTER (month = '2019-01') = 0 AS lapsed
FROM (SELECT user_id, strftime(event_time, '%Y-%m') AS month FROM log_plays)
WHERE user_id IS NOT NULL
GROUP BY 1
HAVING december_plays > 0
