-- Silver events with all five masks.
SELECT timezone('UTC', event_timestamp)::DATE AS event_date, event_id, 'USR_***' || right(user_id, 2) AS user_id,
       session_id, product_id, event_type, quantity, unit_price, event_timestamp,
       full_name, email, credit_card_num, ip_address
FROM silver_events LEFT JOIN (${privacy/masked_users}) USING (user_id)
