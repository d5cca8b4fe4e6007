-- Every bronze row with what the stream does to it: untimed, late, duplicate, invalid or silver.
WITH RECURSIVE
    events AS (${silver/judged_events}),
    arrivals AS (
        SELECT _ingested_at,
               max(max(event_timestamp)) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 5 MINUTES AS watermark
        FROM events GROUP BY _ingested_at
    ),
    placed AS MATERIALIZED (
        SELECT *, event_timestamp > coalesce(watermark, '-infinity') AS is_on_time,
               row_number() OVER (ORDER BY _ingested_at, event_timestamp, user_id, session_id, product_id, event_type,
                                           quantity, unit_price, _source_file) AS place
        FROM events JOIN arrivals USING (_ingested_at)
    ),
    admitted(place) AS (
        SELECT min(place) FROM placed WHERE is_on_time GROUP BY event_id
        UNION ALL
        SELECT min(later.place)
        FROM admitted
        JOIN placed AS held USING (place)
        JOIN placed AS later
          ON later.event_id = held.event_id AND later.is_on_time
         AND later.watermark >= held.event_timestamp + INTERVAL 5 MINUTES
        GROUP BY later.event_id
    )
SELECT *, CASE WHEN event_timestamp IS NULL THEN 'untimed'
               WHEN NOT is_on_time THEN 'late'
               WHEN event_id IS NOT NULL AND place NOT IN (FROM admitted) THEN 'duplicate'
               WHEN failed <> [] THEN 'invalid'
               ELSE 'silver' END AS fate
FROM placed
