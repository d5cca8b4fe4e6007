-- Every silver and gold table with the state of its backup.
WITH paired AS (
    SELECT source.*, backup.table_id AS backup_id,
           (SELECT arg_max(committed_at, commit_version) FROM table_history WHERE table_id = backup.table_id)
               AS last_sync
    FROM stored_tables AS source
    LEFT JOIN (FROM stored_tables WHERE schema_name = 'backup') AS backup USING (catalog_name, table_name)
    WHERE source.schema_name IN ('silver', 'gold')
)
SELECT table_id, catalog_name, schema_name AS layer, table_name, backup_id IS NOT NULL AS has_backup,
       if(backup_id IS NULL, NULL, (SELECT coalesce(sum(row_count), 0)::BIGINT FROM table_files
                                    WHERE table_id = backup_id AND removed_version IS NULL)) AS backup_rows,
       last_sync,
       if(last_sync IS NULL, NULL, (SELECT count(*) FROM table_history
                                    WHERE table_id = paired.table_id AND committed_at > last_sync)) AS commits_behind
FROM paired
