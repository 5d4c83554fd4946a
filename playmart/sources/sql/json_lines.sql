-- The non-blank lines of all .json files. doc is null unless the line is a JSON object.
SELECT *,
       CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
           AS doc
FROM (
    SELECT 'activity' AS dataset, * FROM activity_lines
    UNION ALL
    SELECT 'catalog', * FROM catalog_lines
)
WHERE file_path LIKE '%.json' AND regexp_matches(raw_line, '\S')
