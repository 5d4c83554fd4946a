SELECT a.artist_id, a.song_id AS song_id_a, b.song_id AS song_id_b,
       min(abs(a.duration - b.duration)) AS duration_gap
FROM song_catalog a
JOIN song_catalog b
  ON a.artist_id = b.artist_id AND lower(trim(a.title, ' ')) = lower(trim(b.title, ' '))
WHERE a.artist_id <> '' AND a.song_id < b.song_id AND abs(a.duration - b.duration) <= 2
GROUP BY 1, 2, 3
