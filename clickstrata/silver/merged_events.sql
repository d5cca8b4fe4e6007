-- Silver together with the valid bronze events that it lacks.
SELECT * EXCLUDE (processing_timestamp), false AS is_inserted FROM silver_events
UNION ALL
SELECT event_id, user_id, session_id, product_id, event_type, quantity, unit_price, event_timestamp, true
FROM (${silver/first_copies}) ANTI JOIN silver_events USING (event_id)
WHERE failed = []
