-- One row per stretch in which a user exists with the same attributes.
WITH per_version AS (
         SELECT *, coalesce(_commit_version, 0) AS version,
                if(is_deleted, NULL, [full_name, email, credit_card_num, ip_address]) AS content
         FROM (${users/states})
         WHERE _commit_version IS NULL OR _commit_version >= 1
         QUALIFY effect = max(effect) OVER (PARTITION BY user_id, _commit_version)
     ),
     turning_points AS (
         FROM per_version QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY user_id ORDER BY version)
     )
SELECT user_id, version AS from_version, lead(version) OVER in_order AS to_version,
       _commit_timestamp AS valid_from, lead(_commit_timestamp) OVER in_order AS valid_to,
       full_name, email, credit_card_num, ip_address
FROM turning_points
WINDOW in_order AS (PARTITION BY user_id ORDER BY version)
QUALIFY NOT is_deleted
