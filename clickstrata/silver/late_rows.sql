-- The rows of each arrival that watermarks with four different delays would drop.
WITH events AS (${bronze/typed_events}),
     arrivals AS (
         SELECT _ingested_at, unnest([5, 60, 360, 1440]) AS delay_minutes,
                (SELECT max(event_timestamp) FROM events WHERE _ingested_at < arrival._ingested_at) AS newest
         FROM (SELECT DISTINCT _ingested_at FROM events) AS arrival
     ),
     watermarks AS (SELECT *, newest - to_minutes(delay_minutes) AS watermark_time FROM arrivals)
SELECT _ingested_at, delay_minutes, watermark_time, count(event_timestamp) AS timed_rows,
       count(*) FILTER (event_timestamp <= watermark_time) AS late_rows,
       count(*) FILTER (event_timestamp <= watermark_time AND event_type = 'purchase') AS late_purchases
FROM watermarks JOIN events USING (_ingested_at)
GROUP BY ALL
