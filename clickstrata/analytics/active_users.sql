-- Distinct users in the 1, 7 and 28 days up to each active day.
WITH user_days AS (
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM (${gold/priced_events})
)
SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM user_days) JOIN user_days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
