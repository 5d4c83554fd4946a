SELECT field_name, count(*) FILTER (json_type <> 'null') AS filled_rows
FROM json_fields
WHERE dataset = 'catalog'
GROUP BY field_name
