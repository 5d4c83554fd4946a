SELECT artist_id, level, count(*) AS fact_rows,
       count(DISTINCT song_id) AS song_count, count(DISTINCT user_id) AS user_count
FROM artist_pairs
WHERE year = 2018 AND month = 11
GROUP BY 1, 2
