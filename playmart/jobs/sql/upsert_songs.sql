WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY song_id
        ORDER BY file_date DESC NULLS LAST, year DESC NULLS LAST, duration DESC NULLS LAST,
                 title DESC NULLS LAST, artist_id DESC NULLS LAST
    ) AS place
    FROM (SELECT * FROM song_catalog UNION ALL BY NAME SELECT * FROM catalog_updates)
    WHERE song_id IS NOT NULL
),
originals AS (
    SELECT * FROM ranked WHERE file_date IS NULL
    QUALIFY place = min(place) OVER (PARTITION BY song_id)
)
SELECT w.song_id, w.title, w.artist_id, w.year, w.duration, w.file_date AS updated_on,
       CASE
           WHEN o.song_id IS NULL THEN 'inserted'
           WHEN (w.title, w.artist_id, w.year, w.duration)
               IS DISTINCT FROM (o.title, o.artist_id, o.year, o.duration) THEN 'updated'
           ELSE 'unchanged'
       END AS change_type
FROM ranked w LEFT JOIN originals o ON w.song_id = o.song_id
WHERE w.place = 1
