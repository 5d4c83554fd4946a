WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
layouts (layout, table_name, partition_columns) AS (
    VALUES (1, 'songs', 'year,artist_id'), (2, 'songs', 'year'), (3, 'time', 'year,month'),
           (4, 'songplay', 'year,month'), (5, 'songplay', 'artist_id')
),
sizes (layout, n) AS (
    SELECT 1, count(*) FROM songs GROUP BY year, artist_id
    UNION ALL
    SELECT 2, count(*) FROM songs GROUP BY year
    UNION ALL
    SELECT 3, count(*) FROM (SELECT DISTINCT event_time FROM log_plays)
    GROUP BY year(event_time), month(event_time)
    UNION ALL
    SELECT 4, count(*) FROM artist_pairs GROUP BY year, month
    UNION ALL
    SELECT 5, count(*) FROM artist_pairs GROUP BY artist_id
)
SELECT table_name, partition_columns, count(n) AS partition_count,
       coalesce(sum(n), 0)::BIGINT AS row_count, min(n) AS min_rows, max(n) AS max_rows,
       avg(n) AS mean_rows, max(n) / avg(n) AS skew
FROM layouts LEFT JOIN sizes USING (layout)
GROUP BY 1, 2
