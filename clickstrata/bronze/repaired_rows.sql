-- The bronze rows in which rescued fields fill null payload columns.
WITH candidates AS (
         SELECT *, list_position(['id', 'event_id', 'user_id', 'session_id', 'product_id', 'event_type', 'quantity',
                                  'unit_price', 'event_timestamp'], lower(field_name)) AS place
         FROM (${bronze/rescued_fields})
         WHERE text IS NOT NULL AND place IS NOT NULL
           AND [id, event_id, user_id, session_id, product_id, event_type, quantity, unit_price,
                event_timestamp][place] IS NULL
         QUALIFY row_number() OVER (PARTITION BY row_id, place ORDER BY field_name) = 1
     ),
     filled AS (
         SELECT * EXCLUDE (field_name, text, is_string, place), map(list(place), list(text)) AS fills,
                string_agg(lower(field_name), ',' ORDER BY place) AS repaired_columns
         FROM candidates GROUP BY ALL
     )
SELECT coalesce(id, fills[1]) AS id, coalesce(event_id, fills[2]) AS event_id, coalesce(user_id, fills[3]) AS user_id,
       coalesce(session_id, fills[4]) AS session_id, coalesce(product_id, fills[5]) AS product_id,
       coalesce(event_type, fills[6]) AS event_type, coalesce(quantity, fills[7]) AS quantity,
       coalesce(unit_price, fills[8]) AS unit_price, coalesce(event_timestamp, fills[9]) AS event_timestamp,
       _source_file, repaired_columns
FROM filled
