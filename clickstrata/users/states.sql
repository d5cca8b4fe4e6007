-- The first load and the changes that count. `effect` rises in the order in which they apply.
SELECT *, row_number() OVER (ORDER BY _commit_version NULLS FIRST, _change_type) AS effect,
       _change_type IS NOT DISTINCT FROM 'delete' AS is_deleted
FROM (
    FROM dim_users
    UNION ALL BY NAME
    SELECT DISTINCT * FROM user_changes WHERE _change_type IN ('delete', 'insert', 'update_postimage')
)
