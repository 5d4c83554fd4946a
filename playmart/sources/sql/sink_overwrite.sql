-- Nothing of the table that was replaced remains, not even its partition of undated events.
SELECT DISTINCT * EXCLUDE (ts) FROM play_times WHERE ts IS NOT NULL
