-- The masked state of every user ever seen, deleted ones included.
WITH replica AS (
    SELECT user_id, if(is_deleted, NULL, COLUMNS(['full_name', 'email', 'credit_card_num', 'ip_address'])),
           is_deleted, _commit_version AS last_version
    FROM (${users/last_states})
)
FROM (WITH dim_users AS (FROM replica) FROM (${privacy/masked_users}))
