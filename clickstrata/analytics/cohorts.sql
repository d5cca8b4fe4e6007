-- Weekly cohorts and how many of their users are active in each later week.
WITH weeks AS (
         SELECT *, date_trunc('week', event_date)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
         FROM (${gold/priced_events})
     ),
     sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       round(active_users * 100000 // cohort_size * 0.00001, 4)::DECIMAL(5, 4) AS retention_rate
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
