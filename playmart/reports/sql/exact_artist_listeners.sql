-- The numbers that approx_artist_listeners estimates.
SELECT artist, coalesce(month, 'all') AS period, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT *, strftime(event_time, '%Y-%m') AS month FROM log_plays)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND artist IS NOT NULL
GROUP BY artist, ROLLUP (month)
