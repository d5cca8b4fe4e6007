-- One row per landed line and top-level field name.
SELECT source_file, line_no, landed_at, field.key AS field_name, field.value ->> '$' AS text,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                       WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
FROM (${bronze/classified_lines}), json_each(object) AS field
QUALIFY row_number() OVER (PARTITION BY source_file, line_no, field.key ORDER BY field.id DESC) = 1
