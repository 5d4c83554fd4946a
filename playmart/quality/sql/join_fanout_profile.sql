SELECT *, fact_rows / nullif(sum(fact_rows) OVER (), 0) AS fact_share
FROM (
    SELECT artist, plays, count(artist_name) AS catalog_rows,
           count(DISTINCT artist_id) AS artist_ids, plays * count(artist_name) AS fact_rows
    FROM (SELECT artist, count(*) AS plays FROM log_plays WHERE artist IS NOT NULL GROUP BY 1)
    LEFT JOIN song_catalog ON artist = artist_name
    GROUP BY 1, 2
)
