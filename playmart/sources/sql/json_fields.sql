-- One row per line and top-level field. fits_bigint marks integers within 64 bits.
SELECT dataset, file_path, line_no, field_name,
       CASE
           WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
           WHEN regexp_full_match(spelling, '-?[0-9]+') THEN 'integer'
           ELSE 'float'
       END AS json_type,
       json_type = 'integer' AND TRY_CAST(spelling AS BIGINT) IS NOT NULL AS fits_bigint,
       CASE WHEN json_type NOT IN ('array', 'object') THEN spelling END AS as_text,
       CASE WHEN fits_bigint THEN TRY_CAST(spelling AS BIGINT) END AS as_bigint,
       CASE WHEN json_type IN ('integer', 'float') THEN TRY_CAST(spelling AS DOUBLE) END
           AS as_double
FROM (
    SELECT *,
           json_type(doc, '/' || field_name) AS kind,
           json_extract_string(doc, '/' || field_name) AS spelling
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM json_lines)
)
