-- Bronze with quantity, unit_price and event_timestamp converted, and the unconverted row in `raw`.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(unit_price AS DOUBLE))
         THEN try_cast(unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(event_timestamp, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)? *')
         THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMP))
         WHEN regexp_full_match(event_timestamp,
                                ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d) *')
         THEN try_cast(trim(event_timestamp, ' ') AS TIMESTAMPTZ) END AS event_timestamp
), bronze AS raw
FROM bronze_events AS bronze
