-- The event ids that bronze holds more than once.
SELECT event_id, count(*) AS copies,
       count(DISTINCT [user_id, session_id, product_id, event_type, raw.quantity, raw.unit_price, raw.event_timestamp])
           AS variants,
       count(DISTINCT _source_file) AS source_files, count(DISTINCT _ingested_at) AS ingest_runs,
       min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
       coalesce(last_event_time > first_event_time + INTERVAL 5 MINUTES, false) AS beyond_watermark
FROM (${bronze/typed_events})
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copies > 1
