-- Each purchase with its buyer's views of the product in the week before.
SELECT event_id, user_id, product_id, event_timestamp, touches.*
FROM silver_events AS purchase, LATERAL (
    SELECT count(*) AS touch_count, min(event_timestamp) AS first_touch_time, max(event_timestamp) AS last_touch_time,
           first(session_id ORDER BY event_timestamp DESC, session_id DESC NULLS LAST) AS last_touch_session
    FROM silver_events
    WHERE event_type = 'view' AND user_id = purchase.user_id AND product_id = purchase.product_id
      AND event_timestamp BETWEEN purchase.event_timestamp - INTERVAL 168 HOURS AND purchase.event_timestamp
) AS touches
WHERE purchase.event_type = 'purchase'
