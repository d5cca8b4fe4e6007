-- One-hour windows per product that start every quarter hour.
WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (${gold/priced_events})
)
SELECT window_start, product_id, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count, count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue
FROM spread
GROUP BY ALL
