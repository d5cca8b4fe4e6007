-- The fixed columns of bronze after one run over all landed lines.
WITH fields AS (${bronze/landed_fields}),
     spellings AS (
         SELECT field_name, count(*) AS lines,
                field_name IN ('id', 'event_id', 'user_id', 'session_id', 'product_id', 'event_type', 'quantity',
                               'unit_price', 'event_timestamp') AS is_declared
         FROM fields GROUP BY field_name
     ),
     stored AS (
         SELECT arg_max(field_name, (is_declared, lines, field_name)) AS field_name
         FROM spellings WHERE lower(field_name) NOT IN ('_rescued_data', '_ingested_at', '_source_file')
         GROUP BY lower(field_name)
     ),
     lines AS (FROM (${bronze/classified_lines}) WHERE NOT is_blank),
     texts AS (SELECT source_file, line_no, map(list(field_name), list(text)) AS texts FROM fields GROUP BY ALL),
     rescued AS (
         SELECT source_file, line_no,
                '{' || string_agg(to_json(field.key) || ':' || field.value, ',' ORDER BY field.id) || '}' AS members
         FROM lines, json_each(object) AS field
         WHERE field.key NOT IN (FROM stored)
         GROUP BY ALL
     )
SELECT texts['id'] AS id, texts['event_id'] AS event_id, texts['user_id'] AS user_id,
       texts['session_id'] AS session_id, texts['product_id'] AS product_id, texts['event_type'] AS event_type,
       texts['quantity'] AS quantity,
       -- DuckDB rewrites numbers, so a bare price is taken from the line itself.
       coalesce(nullif(regexp_extract(object, '"unit_price":(-?[0-9][^,}]*)', 1), ''), texts['unit_price'])
           AS unit_price,
       texts['event_timestamp'] AS event_timestamp,
       if(object IS NULL, raw_line, members) AS _rescued_data, source_file AS _source_file
FROM lines LEFT JOIN texts USING (source_file, line_no) LEFT JOIN rescued USING (source_file, line_no)
