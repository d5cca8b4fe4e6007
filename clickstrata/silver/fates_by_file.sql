-- How many rows of each file meet each fate.
SELECT _source_file, count(*) AS bronze_rows, count(*) FILTER (fate = 'untimed') AS untimed_rows,
       count(*) FILTER (fate = 'late') AS late_rows, count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows, count(*) FILTER (fate = 'silver') AS silver_rows
FROM (${silver/row_fates})
GROUP BY _source_file
