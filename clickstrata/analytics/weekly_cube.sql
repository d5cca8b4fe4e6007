-- All subtotals over week, product and event type.
SELECT grouping(week_start, product_id, event_type)::INTEGER AS grouping_level, week_start, product_id, event_type,
       count(*) AS event_count, sum(quantity)::BIGINT AS total_quantity,
       try_cast(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS total_revenue, count(DISTINCT user_id) AS unique_users
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM (${gold/priced_events}))
GROUP BY CUBE (week_start, product_id, event_type)
HAVING count(*) > 0
