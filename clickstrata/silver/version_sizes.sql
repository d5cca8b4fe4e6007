-- The versions of silver loaded month by month and rolled back to the turn of the year.
WITH appends AS (
         SELECT row_number() OVER (ORDER BY max(processing_timestamp)) - 1 AS commit_version,
                max(processing_timestamp) AS data_as_of
         FROM silver_events GROUP BY date_trunc('month', timezone('UTC', processing_timestamp))
     ),
     commits AS (
         SELECT commit_version, 'APPEND' AS operation_name, data_as_of, NULL::BIGINT AS restored_version FROM appends
         UNION ALL
         SELECT (SELECT count(*) FROM appends), 'RESTORE', max(data_as_of), max(commit_version)
         FROM appends WHERE data_as_of <= TIMESTAMPTZ '2025-01-01 00:00:00+00' HAVING count(*) > 0
     )
SELECT commits.*, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT user_id) AS unique_users
FROM commits JOIN silver_events ON processing_timestamp <= data_as_of
GROUP BY ALL
