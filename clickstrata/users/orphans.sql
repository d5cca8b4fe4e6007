-- The users with events that the dimension lacks.
SELECT user_id, count(*) AS event_count, try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue,
       min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
       user_id IN (SELECT user_id FROM users_reload) AS in_reload
FROM (${gold/priced_events}) ANTI JOIN dim_users USING (user_id)
GROUP BY user_id
