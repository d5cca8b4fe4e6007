-- The ten products with the most purchase revenue on each day.
WITH sales AS (
         SELECT event_date, product_id, try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue
         FROM (${gold/priced_events}) WHERE event_type = 'purchase' GROUP BY ALL
     ),
     ranked AS (
         SELECT event_date,
                row_number() OVER (PARTITION BY event_date ORDER BY purchase_revenue DESC, product_id)::INTEGER
                    AS revenue_rank,
                product_id, purchase_revenue,
                purchase_revenue::DOUBLE / nullif(sum(purchase_revenue) OVER (PARTITION BY event_date), 0)::DOUBLE
                    AS revenue_share
         FROM sales
     )
SELECT today.*, earlier.revenue_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS earlier ON earlier.product_id = today.product_id AND earlier.event_date = today.event_date - 1
WHERE today.revenue_rank <= 10
