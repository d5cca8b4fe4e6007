-- Silver as a batch over all of bronze gives it.
SELECT event_id, user_id, session_id, product_id, event_type, quantity, unit_price, event_timestamp,
       full_name, email, credit_card_num, ip_address
FROM (${silver/first_copies}) LEFT JOIN (${privacy/masked_users}) USING (user_id)
WHERE failed = []
