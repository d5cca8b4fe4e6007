-- Recency, frequency and spend of each buyer, scored from 1 to 5.
WITH events AS (${gold/priced_events}),
     buyers AS (
         SELECT user_id, ((SELECT max(event_date) FROM events) - max(event_date))::INTEGER AS recency_days,
                count(DISTINCT event_date) AS purchase_days, try_cast(sum(paid) AS DECIMAL(18, 2)) AS total_spend
         FROM events WHERE event_type = 'purchase' GROUP BY user_id
     )
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * if(total_spend IS NULL, 0, rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM buyers
