-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; one edit is spelled out.
WITH unmatched AS (
    SELECT artist, lower(trim(artist, ' ')) AS a, count(*) AS plays
    FROM log_plays ANTI JOIN song_catalog ON artist = artist_name
    WHERE artist IS NOT NULL
    GROUP BY 1, 2
),
names AS (SELECT DISTINCT artist_name, lower(trim(artist_name, ' ')) AS b FROM song_catalog),
close AS MATERIALIZED (
    SELECT * FROM unmatched JOIN names ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
),
candidates AS (
    SELECT artist, artist_name, (a <> b)::INT AS distance
    FROM close
    WHERE a <> '' AND b <> '' AND list_bool_or(list_transform(
        range(1, greatest(length(a), length(b)) + 1),
        lambda i: left(a, i - 1) = left(b, i - 1) AND (
            substr(a, i + 1) IN (substr(b, i + 1), substr(b, i)) OR substr(a, i) = substr(b, i + 1)
        )
    ))
)
SELECT artist, plays, first(artist_name ORDER BY distance, artist_name) AS candidate_name,
       min(distance) AS distance, count(artist_name) AS candidate_count
FROM unmatched LEFT JOIN candidates USING (artist)
GROUP BY 1, 2
