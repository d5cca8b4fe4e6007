-- Every commit with the files it added and removed, and the size of its table after it.
WITH paired AS (
    SELECT *, added_version <= commit_version AND coalesce(removed_version > commit_version, true) AS is_live
    FROM table_history LEFT JOIN stored_tables USING (table_id) LEFT JOIN table_files USING (table_id)
)
SELECT table_id, commit_version, catalog_name || '.' || schema_name || '.' || table_name AS full_table_name,
       committed_at, operation_name, count(*) FILTER (added_version = commit_version) AS files_added,
       count(*) FILTER (removed_version = commit_version) AS files_removed, count(*) FILTER (is_live) AS live_files,
       coalesce(sum(row_count) FILTER (is_live), 0)::BIGINT AS live_rows,
       coalesce(sum(size_bytes) FILTER (is_live), 0)::BIGINT AS live_bytes
FROM paired
GROUP BY ALL
