SELECT decade, gender, level, count(*) AS plays,
       count(DISTINCT song_id) AS songs, count(DISTINCT user_id) AS listeners
FROM track_plays
JOIN (
    SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade FROM song_catalog GROUP BY 1
) USING (song_id)
GROUP BY 1, 2, 3
