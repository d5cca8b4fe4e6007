-- The dimension at version 20 and at the turn of the year.
WITH states AS (${users/states}),
     targets(target_kind, version) AS (
         SELECT 'version', 20
         UNION ALL
         SELECT 'timestamp', max(_commit_version)
         FROM states WHERE _commit_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
     )
SELECT target_kind, user_id, full_name, email, credit_card_num, ip_address
FROM targets JOIN states ON _commit_version IS NULL OR _commit_version <= version
QUALIFY effect = max(effect) OVER (PARTITION BY target_kind, user_id) AND NOT is_deleted
