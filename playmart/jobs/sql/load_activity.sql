-- Without songplay_id, whose values are up to the run.
SELECT * FROM file_pairs
