-- The dimension after the whole feed.
SELECT user_id, full_name, email, credit_card_num, ip_address, _commit_version AS last_version
FROM (${users/last_states})
WHERE NOT is_deleted
