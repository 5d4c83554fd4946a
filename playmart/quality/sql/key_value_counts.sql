-- The counts of all key values, of which approx_heavy_keys estimates the largest.
SELECT field_name, key_value,
       (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_rows, count(*) AS row_count
FROM (SELECT artist, userId, location FROM activity_log)
UNPIVOT (key_value FOR field_name IN (artist, userId, location))
GROUP BY 1, 2
