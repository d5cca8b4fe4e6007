-- The columns of a table without declared fields after each daily ingest run.
WITH fields AS (SELECT *, timezone('UTC', landed_at)::DATE AS day FROM (${bronze/landed_fields})),
     runs AS (
         SELECT timezone('UTC', landed_at)::DATE AS run_date,
                sum(count(*) FILTER (NOT is_blank)) OVER (ORDER BY run_date)::BIGINT AS table_rows
         FROM (${bronze/classified_lines}) GROUP BY run_date
     ),
     winners AS (
         SELECT day, field_name FROM fields
         WHERE lower(field_name) NOT IN ('_rescued_data', '_ingested_at', '_source_file')
         GROUP BY day, field_name
         QUALIFY row_number() OVER (PARTITION BY lower(field_name) ORDER BY day, count(*) DESC, field_name DESC) = 1
     ),
     placed AS (SELECT *, row_number() OVER (ORDER BY day, field_name)::INTEGER AS column_position FROM winners)
SELECT run_date, field_name AS column_name, column_position, day = run_date AS is_new, table_rows,
       (SELECT count(text) FROM fields WHERE fields.field_name = placed.field_name AND fields.day <= run_date)
           AS filled_rows
FROM runs JOIN placed ON day <= run_date
