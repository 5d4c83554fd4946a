WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist FROM log_plays)
    WHERE COLUMNS(*) IS NOT NULL
),
pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist,
       (row_number() OVER (
           PARTITION BY artist ORDER BY similarity DESC, shared_sessions DESC, related_artist
       ))::INT AS position,
       related_artist, shared_sessions, similarity
FROM pairs
QUALIFY position <= 10
