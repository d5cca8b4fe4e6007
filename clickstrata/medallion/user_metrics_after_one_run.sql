-- The user metrics when all landed lines arrive together.
WITH bronze_events AS (SELECT *, 1 AS _ingested_at FROM (${bronze/ingested_rows})),
     silver_events AS (${silver/cleansed_events})
FROM (${gold/daily_user_metrics})
