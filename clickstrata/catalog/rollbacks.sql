-- What a rollback to version 0, or to the turn of the year, would do to each table.
WITH versions AS (
         SELECT table_id, concat_ws('.', catalog_name, schema_name, table_name) AS name,
                max(commit_version) AS current_version,
                [max(commit_version) FILTER (commit_version = 0),
                 max(commit_version) FILTER (committed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')] AS candidates
         FROM stored_tables LEFT JOIN table_history USING (table_id) GROUP BY ALL
     ),
     targets AS (
         SELECT *, unnest(['version', 'timestamp']) AS target_kind, unnest(candidates) AS target_version,
                unnest(['VERSION AS OF 0', 'TIMESTAMP AS OF ''2025-01-01''']) AS clause
         FROM versions
     ),
     paired AS (
         SELECT *, if(target_version IS NULL, NULL, 0) AS zero,
                added_version <= target_version AND coalesce(removed_version > target_version, true) AS was_live,
                added_version <= current_version AND coalesce(removed_version > current_version, true) AS is_live
         FROM targets LEFT JOIN table_files USING (table_id)
     )
SELECT table_id, target_kind, target_version,
       zero + count(*) FILTER (was_live AND NOT is_live) AS files_restored,
       zero + count(*) FILTER (is_live AND NOT was_live) AS files_dropped,
       (zero + coalesce(sum(row_count) FILTER (was_live AND NOT is_live), 0))::BIGINT AS rows_restored,
       (zero + coalesce(sum(row_count) FILTER (is_live AND NOT was_live), 0))::BIGINT AS rows_dropped,
       'RESTORE TABLE ' || name || ' TO ' || clause AS restore_statement
FROM paired
GROUP BY table_id, target_kind, target_version, zero, name, clause
