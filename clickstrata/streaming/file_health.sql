-- The lines of each landed file by class.
WITH bronze_events AS (
    SELECT *, object ->> 'event_id' AS event_id, object ->> 'user_id' AS user_id, object ->> 'product_id' AS product_id,
           object ->> 'quantity' AS quantity, object ->> 'unit_price' AS unit_price,
           object ->> 'event_timestamp' AS event_timestamp
    FROM (${bronze/classified_lines})
)
SELECT source_file, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (object IS NULL AND NOT is_blank) AS broken_lines,
       count(object) FILTER (failed <> []) AS invalid_lines, count(*) FILTER (failed = []) AS valid_lines,
       10 * (broken_lines + invalid_lines) > line_count - blank_lines AS needs_attention
FROM (${silver/judged_events})
GROUP BY source_file
