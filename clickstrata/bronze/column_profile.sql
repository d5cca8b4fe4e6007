-- Counts and the commonest value of each payload column.
WITH cells AS (
         SELECT unnest(['id', 'event_id', 'user_id', 'session_id', 'product_id', 'event_type', 'quantity',
                        'unit_price', 'event_timestamp']) AS column_name,
                unnest([id, event_id, user_id, session_id, product_id, event_type, raw.quantity, raw.unit_price,
                        raw.event_timestamp]) AS text,
                unnest([regexp_full_match(id, ' *[+-]?[0-9]+ *') AND try_cast(id AS BIGINT) IS NOT NULL,
                        true, true, true, true, true,
                        quantity IS NOT NULL, unit_price IS NOT NULL, event_timestamp IS NOT NULL]) AS converts
         FROM (${bronze/typed_events})
     ),
     counted AS (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS frequency FROM cells)
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(text) FILTER (NOT converts) AS unreadable_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY column_name
