-- Holds while every year fits into one file.
SELECT year, count(*) AS row_count, count(DISTINCT coalesce(artist_id, '')) AS folders_before,
       1::BIGINT AS files_after
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records)
GROUP BY year
