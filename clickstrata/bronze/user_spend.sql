-- Activity and spend of each known user in uncleansed bronze.
SELECT user_id, email, count(event_id) AS total_user_events, max(raw.event_timestamp) AS latest_event_timestamp,
       round(sum(if(event_type = 'purchase', quantity * unit_price::VARCHAR::DECIMAL(28, 10), 0)), 2)::DOUBLE
           AS total_spend
FROM (${bronze/typed_events}) JOIN (${privacy/masked_users}) USING (user_id)
GROUP BY ALL
