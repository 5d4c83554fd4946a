SELECT year, month,
       count(*) FILTER (file_date < DATE '2018-12-01') AS rows_before,
       count(*) AS rows_after
FROM artist_pairs
WHERE file_date < DATE '2018-12-01' OR (year = 2018 AND month = 11)
GROUP BY 1, 2
