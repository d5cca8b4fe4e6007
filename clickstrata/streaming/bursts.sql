-- Per user and day, the events that are at least the tenth within a minute.
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_timestamp) RANGE 59999999 PRECEDING) AS load
    FROM (${gold/priced_events})
)
SELECT user_id, event_date, min(event_timestamp) AS first_burst_time, count(*) AS burst_rows, max(load) AS peak_load
FROM loads
WHERE load >= 10
GROUP BY ALL
