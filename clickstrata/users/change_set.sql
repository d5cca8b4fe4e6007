-- The changes that turn the dimension into its reload.
SELECT user_id, if(user_id IN (SELECT user_id FROM users_reload), 'update_preimage', 'delete') AS _change_type,
       * EXCLUDE (user_id)
FROM (FROM dim_users EXCEPT FROM users_reload)
UNION ALL
SELECT user_id, if(user_id IN (SELECT user_id FROM dim_users), 'update_postimage', 'insert'), * EXCLUDE (user_id)
FROM (FROM users_reload EXCEPT FROM dim_users)
