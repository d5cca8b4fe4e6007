-- Every landed value that doesn't fit the declared, typed schema, with the reason.
WITH bronze_events AS (
         SELECT *, text AS quantity, text AS unit_price, text AS event_timestamp,
                ['id', 'event_id', 'user_id', 'session_id', 'product_id', 'event_type', 'quantity', 'unit_price',
                 'event_timestamp'] AS declared
         FROM (${bronze/landed_fields}) WHERE text IS NOT NULL
     )
SELECT source_file, line_no, field_name, text AS raw_value,
       CASE WHEN NOT list_contains(declared, lower(field_name)) THEN 'unknown_field'
            WHEN NOT list_contains(declared, field_name) THEN 'case_mismatch'
            WHEN CASE field_name
                     WHEN 'id' THEN NOT regexp_full_match(text, ' *[+-]?[0-9]+ *') OR try_cast(text AS BIGINT) IS NULL
                     WHEN 'quantity' THEN quantity IS NULL
                     WHEN 'unit_price' THEN unit_price IS NULL
                     WHEN 'event_timestamp' THEN event_timestamp IS NULL
                 END THEN 'type_mismatch' END AS reason
FROM (${bronze/typed_events})
WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line_no, '', raw_line, 'malformed_line'
FROM (${bronze/classified_lines}) WHERE object IS NULL AND NOT is_blank
