-- Each user's events, cut wherever more than 30 minutes pass.
WITH gaps AS (
         SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTES AS follows_pause
         FROM (${gold/priced_events})
         WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp)
     ),
     numbered AS (
         SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
         FROM gaps
     )
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue
FROM numbered
GROUP BY user_id, visit
