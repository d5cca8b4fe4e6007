-- Rows and revenue per day before and after silver is replaced by its backup.
WITH both_states AS (SELECT *, true AS is_before FROM silver_events UNION ALL SELECT *, false FROM silver_backup),
     priced AS (WITH silver_events AS (FROM both_states) FROM (${gold/priced_events}))
SELECT event_date, count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
       try_cast(coalesce(sum(revenue) FILTER (is_before), 0) AS DECIMAL(18, 2)) AS revenue_before,
       try_cast(coalesce(sum(revenue) FILTER (NOT is_before), 0) AS DECIMAL(18, 2)) AS revenue_after
FROM priced
GROUP BY event_date
