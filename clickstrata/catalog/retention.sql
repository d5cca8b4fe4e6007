-- Expired commits and purgeable files per table.
WITH commits AS (
         SELECT *, committed_at + INTERVAL 336 HOURS < max(committed_at) OVER () AS frees_files,
                committed_at + INTERVAL 1440 HOURS < max(committed_at) OVER ()
                    AND commit_version < max(commit_version) OVER (PARTITION BY table_id) AS is_expired
         FROM table_history
     ),
     removed AS (
         SELECT files.table_id, size_bytes, coalesce(frees_files, false) AS is_purgeable
         FROM table_files AS files
         LEFT JOIN commits ON commits.table_id = files.table_id AND commit_version = removed_version
         WHERE removed_version IS NOT NULL
     )
SELECT stored.table_id,
       (SELECT count(*) FROM commits WHERE table_id = stored.table_id AND is_expired) AS expired_commits,
       (SELECT min(commit_version) FROM commits WHERE table_id = stored.table_id AND NOT is_expired)
           AS oldest_kept_version,
       count(*) FILTER (is_purgeable) AS purgeable_files,
       sum(if(is_purgeable, size_bytes, 0))::BIGINT AS purgeable_bytes,
       count(*) FILTER (NOT is_purgeable) AS held_files, sum(if(NOT is_purgeable, size_bytes, 0))::BIGINT AS held_bytes
FROM stored_tables AS stored LEFT JOIN removed ON removed.table_id = stored.table_id
GROUP BY stored.table_id
