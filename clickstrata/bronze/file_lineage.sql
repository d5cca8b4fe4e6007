-- What each ingested file brought, and how much of it was new.
WITH dated AS (
         SELECT *, min(_ingested_at) OVER (PARTITION BY _source_file) AS first_ingested_at FROM (${bronze/typed_events})
     ),
     owned AS (
         SELECT *,
                first(_source_file) OVER (PARTITION BY event_id ORDER BY first_ingested_at, _source_file) AS first_file
         FROM dated
     )
SELECT _source_file, count(*) AS row_count, count(_rescued_data) AS rescued_rows,
       count(DISTINCT _ingested_at) AS ingest_runs, first_ingested_at,
       min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
       count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT event_id) FILTER (first_file = _source_file) AS new_events
FROM owned
GROUP BY ALL
