-- Traffic, revenue, reach and funnel rates per day and product. Quotients are rounded half-up in whole numbers.
SELECT event_date, product_id, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       try_cast(sum(revenue) AS DECIMAL(18, 2)) AS total_revenue,
       round(round((sum(revenue) * 10000000)::HUGEINT // nullif(count(revenue), 0) * 0.0000001, 6), 2)::DECIMAL(18, 2)
           AS avg_revenue_per_event,
       sum(quantity)::BIGINT AS total_quantity_sold,
       round(round((sum(price) * 10000000)::HUGEINT // nullif(count(price), 0) * 0.0000001, 6), 2)::DECIMAL(18, 2)
           AS avg_unit_price,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       try_cast(if(cart_count > 0, round(purchase_count * 100000 // cart_count * 0.00001, 4), 0) AS DECIMAL(5, 4))
           ::DECIMAL(14, 4) AS cart_to_purchase_rate,
       try_cast(if(view_count > 0, round(purchase_count * 100000 // view_count * 0.00001, 4), 0) AS DECIMAL(5, 4))
           ::DECIMAL(14, 4) AS view_to_purchase_rate
FROM (${gold/priced_events})
GROUP BY event_date, product_id
