-- The bronze rows that fail a rule, unconverted.
SELECT id, event_id, user_id, session_id, product_id, event_type, raw.quantity, raw.unit_price, raw.event_timestamp,
       _rescued_data, _source_file, array_to_string(failed, ',') AS failed_rules
FROM (${silver/judged_events})
WHERE failed <> []
