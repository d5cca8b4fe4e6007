-- Activity, revenue and conversion per day and user. Quotients are rounded half-up in whole numbers.
SELECT event_date, user_id, count(*) AS total_events, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       try_cast(sum(revenue) AS DECIMAL(18, 2)) AS total_revenue,
       round(round((sum(revenue) * 10000000)::HUGEINT // nullif(count(revenue), 0) * 0.0000001, 6), 2)::DECIMAL(18, 2)
           AS avg_order_value,
       max(revenue) AS max_order_value, count(DISTINCT product_id) AS unique_products_viewed,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT session_id) AS session_count,
       min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
       try_cast(if(view_count > 0, round(purchase_count * 100000 // view_count * 0.00001, 4), 0) AS DECIMAL(5, 4))
           ::DECIMAL(14, 4) AS conversion_rate
FROM (${gold/priced_events})
GROUP BY event_date, user_id
