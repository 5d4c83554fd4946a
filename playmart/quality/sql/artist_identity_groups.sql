WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
    FROM song_catalog
    WHERE artist_id <> ''
),
reached (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reached r JOIN credits a ON r.other_id = a.artist_id JOIN credits b ON a.name = b.name
),
members AS (SELECT artist_id, min(other_id) AS group_id FROM reached GROUP BY 1)
SELECT artist_id, group_id, group_size, name_count
FROM members
JOIN (
    SELECT group_id, count(DISTINCT artist_id) AS group_size, count(DISTINCT name) AS name_count
    FROM members JOIN credits USING (artist_id)
    GROUP BY 1
) USING (group_id)
