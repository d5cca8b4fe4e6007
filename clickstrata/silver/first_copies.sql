-- The first ingested copy of each event id.
FROM (${silver/judged_events})
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at, event_timestamp, user_id, session_id, product_id, event_type, quantity, unit_price
) = 1
