-- Without play_key, which is a hash of these columns.
SELECT ts, user_id, session_id, item_in_session, song_id, artist_id,
       row_number() OVER (
           PARTITION BY ts, user_id, session_id, item_in_session, song_id, artist_id
       ) AS copy_no
FROM artist_pairs
