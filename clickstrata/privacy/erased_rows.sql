-- The rows that each deleted user had in the three tables.
SELECT user_id, _commit_timestamp AS deleted_at,
       (SELECT count(*) FROM bronze_events WHERE user_id = erased.user_id) AS bronze_rows,
       (SELECT count(*) FROM silver_events WHERE user_id = erased.user_id) AS silver_rows,
       (SELECT count(*) FROM silver_backup WHERE user_id = erased.user_id) AS backup_rows,
       0::BIGINT AS rows_left
FROM (${users/last_states}) AS erased
WHERE is_deleted
