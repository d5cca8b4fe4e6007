-- One row per bronze row, numbered in `row_id`, and top-level field name of its rescued data.
SELECT bronze.*, field.key AS field_name, field.value ->> '$' AS text, field.type = 'VARCHAR' AS is_string
FROM (SELECT *, row_number() OVER () AS row_id FROM bronze_events) AS bronze,
     json_each(CASE WHEN json_valid(_rescued_data) AND regexp_matches(_rescued_data, '^\s*\{')
                    THEN _rescued_data END) AS field
QUALIFY row_number() OVER (PARTITION BY row_id, field.key ORDER BY field.id DESC) = 1
