-- Views with the carts that follow them within half an hour.
SELECT user_id, session_id, product_id, viewed.event_id AS view_event_id, viewed.event_timestamp AS view_time,
       carted.event_id AS cart_event_id, carted.event_timestamp AS cart_time
FROM silver_events AS viewed JOIN silver_events AS carted USING (user_id, session_id, product_id)
WHERE viewed.event_type = 'view' AND carted.event_type = 'cart'
  AND cart_time BETWEEN view_time AND view_time + INTERVAL 30 MINUTES
