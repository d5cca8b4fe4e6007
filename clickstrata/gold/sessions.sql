-- One row per session.
SELECT user_id, session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS unique_products,
       first(product_id ORDER BY event_timestamp, product_id) AS entry_product,
       last(product_id ORDER BY event_timestamp, product_id) AS exit_product,
       try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue
FROM (${gold/priced_events})
WHERE session_id IS NOT NULL
GROUP BY ALL
