WITH records AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id <> ''),
names AS (
    SELECT artist_id, artist_name FROM records WHERE artist_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
locations AS (
    SELECT artist_id, artist_location FROM records WHERE artist_location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
coordinates AS (
    SELECT artist_id, artist_longitude, artist_latitude
    FROM records
    WHERE abs(artist_longitude) <= 180 AND abs(artist_latitude) <= 90
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, artist_longitude, artist_latitude
    ) = 1
)
SELECT artist_id, artist_name, artist_location, artist_longitude, artist_latitude, song_count
FROM (SELECT artist_id, count(DISTINCT song_id) AS song_count FROM records GROUP BY 1)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN coordinates USING (artist_id)
