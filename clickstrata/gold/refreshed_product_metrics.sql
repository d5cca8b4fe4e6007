-- The product metrics, with what the events processed from 2025-01-06 on did to each row.
WITH actions AS (
    SELECT event_date, product_id,
           CASE WHEN max(processing_timestamp) < TIMESTAMPTZ '2025-01-06 00:00:00+00' THEN 'kept'
                WHEN min(processing_timestamp) < TIMESTAMPTZ '2025-01-06 00:00:00+00' THEN 'updated'
                ELSE 'inserted' END AS refresh_action
    FROM (${gold/priced_events}) GROUP BY event_date, product_id
)
FROM (${gold/product_daily_metrics}) JOIN actions USING (event_date, product_id)
