WITH cells AS (
    SELECT 'activity_log' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM activity_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT 'activity_log', column_name, NULL, 0 FROM (DESCRIBE activity_log)
    UNION ALL
    SELECT 'song_catalog', column_name, NULL, 0 FROM (DESCRIBE song_catalog)
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(cell = '', n, 0))::BIGINT AS empty_count,
       count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY 1, 2
