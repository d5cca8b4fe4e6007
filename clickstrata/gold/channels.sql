-- Traffic and purchases per day and channel label, when all landed lines arrive together.
WITH bronze_events AS (SELECT *, 1 AS _ingested_at FROM (${bronze/ingested_rows})),
     silver_events AS (${silver/cleansed_events}),
     fields AS (SELECT *, if(json_valid(text), text, NULL) AS json FROM (${bronze/landed_fields})),
     line_labels AS (
         SELECT source_file, line_no, 'device' AS channel_kind, text AS channel_value
         FROM fields WHERE field_name = 'device' AND text IS NOT NULL
         UNION ALL
         (SELECT source_file, line_no, 'campaign', member.value ->> '$'
          FROM fields, json_each(json) AS member
          WHERE field_name = 'campaign' AND member.key = 'name'
          QUALIFY member.id = max(member.id) OVER (PARTITION BY source_file, line_no) AND member.type = 'VARCHAR')
         UNION ALL
         SELECT source_file, line_no, 'tag', element.value ->> '$'
         FROM fields, json_each(json) AS element
         WHERE field_name = 'tags' AND json_type(fields.json) = 'ARRAY' AND element.type = 'VARCHAR'
     ),
     labels AS (
         SELECT DISTINCT text AS event_id, channel_kind, channel_value
         FROM line_labels JOIN fields USING (source_file, line_no)
         WHERE field_name = 'event_id'
     )
SELECT event_date, channel_kind, channel_value, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       try_cast(sum(paid) AS DECIMAL(18, 2)) AS purchase_revenue
FROM (SELECT *, unnest(['device', 'campaign', 'tag']) AS channel_kind FROM (${gold/priced_events}))
LEFT JOIN labels USING (event_id, channel_kind)
GROUP BY ALL
