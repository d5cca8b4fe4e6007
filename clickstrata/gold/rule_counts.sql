-- The rows of the two gold tables that pass and fail each of their rules.
WITH users AS (${gold/daily_user_metrics}),
     outcomes(table_name, rule_name, on_failure, passes) AS (
         SELECT 'gold_daily_user_metrics', 'valid_event_date', 'drop', event_date IS NOT NULL FROM users
         UNION ALL
         SELECT 'gold_daily_user_metrics', 'valid_user_id', 'drop', user_id IS NOT NULL FROM users
         UNION ALL
         SELECT 'gold_daily_user_metrics', 'reasonable_revenue', 'warn', coalesce(total_revenue >= 0, false) FROM users
         UNION ALL
         SELECT 'gold_product_daily_metrics', 'valid_product_date', 'drop',
                event_date IS NOT NULL AND product_id IS NOT NULL
         FROM (${gold/product_daily_metrics})
     )
SELECT table_name, rule_name, on_failure, count(*) FILTER (passes) AS passed_rows,
       count(*) FILTER (NOT passes) AS failed_rows
FROM outcomes
GROUP BY ALL
