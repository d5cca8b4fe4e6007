-- Every cart with its value, its deadline, and whether it was bought by then.
WITH carts AS (
    SELECT user_id, product_id, event_timestamp AS cart_time, event_timestamp + INTERVAL 24 HOURS AS deadline,
           max(revenue) AS cart_value
    FROM (${gold/priced_events}) WHERE event_type = 'cart' GROUP BY ALL
)
SELECT *, EXISTS (
    FROM silver_events
    WHERE event_type = 'purchase' AND user_id = carts.user_id AND product_id = carts.product_id
      AND event_timestamp BETWEEN cart_time AND deadline
) AS converted
FROM carts
