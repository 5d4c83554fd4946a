SELECT dataset, field_name,
       CASE
           WHEN bool_and(json_type = 'null') THEN 'string'
           WHEN bool_and(json_type = 'null' OR fits_bigint) THEN 'bigint'
           WHEN bool_and(json_type IN ('null', 'integer', 'float')) THEN 'double'
           WHEN bool_and(json_type IN ('null', 'boolean')) THEN 'boolean'
           WHEN bool_and(json_type IN ('null', 'object')) THEN 'struct'
           WHEN bool_and(json_type IN ('null', 'array')) THEN 'array'
           ELSE 'string'
       END AS inferred_type,
       (row_number() OVER (PARTITION BY dataset ORDER BY field_name))::INT AS position
FROM json_fields
GROUP BY 1, 2
