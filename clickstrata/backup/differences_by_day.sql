-- Silver against its backup, day by day.
WITH tallied AS (
    SELECT event_timestamp, change_type AS kind, copies FROM (${backup/row_changes})
    UNION ALL SELECT event_timestamp, 'source', 1 FROM silver_events
    UNION ALL SELECT event_timestamp, 'backup', 1 FROM silver_backup
)
SELECT timezone('UTC', event_timestamp)::DATE AS event_date,
       count(*) FILTER (kind = 'source') AS source_rows, count(*) FILTER (kind = 'backup') AS backup_rows,
       sum(if(kind = 'insert', copies, 0))::BIGINT AS missing_rows,
       sum(if(kind = 'delete', copies, 0))::BIGINT AS extra_rows,
       CASE WHEN source_rows <> backup_rows THEN 'count_differs' WHEN missing_rows > 0 THEN 'content_differs'
            ELSE 'ok' END AS status
FROM tallied
GROUP BY event_date
