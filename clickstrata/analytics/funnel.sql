-- Sessions that viewed, then carted, then bought each product.
WITH viewed AS (
         SELECT user_id, session_id, product_id, min(event_timestamp) AS viewed_at
         FROM silver_events WHERE event_type = 'view' AND session_id IS NOT NULL GROUP BY ALL
     ),
     carted AS (
         SELECT user_id, session_id, product_id,
                min(event_timestamp) FILTER (event_type = 'cart' AND event_timestamp >= viewed_at) AS carted_at,
                max(event_timestamp) FILTER (event_type = 'purchase') AS bought_at
         FROM viewed JOIN silver_events USING (user_id, session_id, product_id) GROUP BY ALL
     )
SELECT product_id, count(*) AS viewed_sessions, count(carted_at) AS carted_sessions,
       count(*) FILTER (bought_at >= carted_at) AS purchased_sessions,
       round(purchased_sessions * 100000 // viewed_sessions * 0.00001, 4)::DECIMAL(5, 4) AS funnel_rate
FROM carted
GROUP BY product_id
