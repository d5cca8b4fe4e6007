-- The rows that silver and its backup hold a different number of times.
SELECT *, 'insert' AS change_type, count(*) AS copies
FROM (FROM silver_events EXCEPT ALL FROM silver_backup) GROUP BY ALL
UNION ALL
SELECT *, 'delete', count(*) FROM (FROM silver_backup EXCEPT ALL FROM silver_events) GROUP BY ALL
