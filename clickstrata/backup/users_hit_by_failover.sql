-- The users whose event count, latest event or purchase spend differs between silver and its backup.
WITH live AS (
         SELECT user_id, count(*) AS events, max(event_timestamp) AS latest, sum(paid) AS spend
         FROM (${gold/priced_events}) GROUP BY user_id
     ),
     copy AS (
         WITH silver_events AS (FROM silver_backup)
         SELECT user_id, count(*) AS events, max(event_timestamp) AS latest, sum(paid) AS spend
         FROM (${gold/priced_events}) GROUP BY user_id
     )
SELECT user_id, email, coalesce(live.events, 0) AS live_events, coalesce(copy.events, 0) AS backup_events,
       live.latest AS live_last_event_time, copy.latest AS backup_last_event_time,
       try_cast(coalesce(live.spend, 0) AS DECIMAL(18, 2)) AS live_spend,
       try_cast(coalesce(copy.spend, 0) AS DECIMAL(18, 2)) AS backup_spend
FROM live FULL JOIN copy USING (user_id) LEFT JOIN (${privacy/masked_users}) USING (user_id)
WHERE (live_events, live_last_event_time, live_spend)
      IS DISTINCT FROM (backup_events, backup_last_event_time, backup_spend)
