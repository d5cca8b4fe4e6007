-- Every landed field name, with its counts, its kinds of values and its first appearance.
SELECT field_name, count(*) AS line_count, count(*) - count(kind) AS null_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS value_kinds,
       min(landed_at) AS first_landed_at, first(source_file ORDER BY landed_at, source_file) AS first_file
FROM (${bronze/landed_fields})
GROUP BY field_name
