-- Purchases of the watched products in uncleansed bronze.
SELECT product_id, event_type, count(DISTINCT session_id) AS unique_sessions, sum(quantity)::BIGINT AS total_qty,
       round((sum(unit_price::VARCHAR::DECIMAL(28, 10)) * 1000)::DECIMAL(38, 0)::HUGEINT
             // count(unit_price) * 0.001, 2)
           ::DOUBLE AS avg_unit_price
FROM (${bronze/typed_events})
WHERE product_id IN ('PROD_10', 'PROD_25', 'PROD_50') AND event_type = 'purchase'
GROUP BY ALL
