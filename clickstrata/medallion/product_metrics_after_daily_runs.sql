-- The product metrics when the lines of each landing day arrive on their own.
WITH bronze_events AS (
         SELECT object ->> 'event_id' AS event_id, object ->> 'user_id' AS user_id,
                object ->> 'session_id' AS session_id, object ->> 'product_id' AS product_id,
                object ->> 'event_type' AS event_type, object ->> 'quantity' AS quantity,
                object ->> 'unit_price' AS unit_price, object ->> 'event_timestamp' AS event_timestamp,
                timezone('UTC', landed_at)::DATE AS _ingested_at, source_file AS _source_file
         FROM (${bronze/classified_lines})
     ),
     silver_events AS (${silver/cleansed_events})
FROM (${gold/product_daily_metrics})
