-- Each purchase with what was on file for its user at that moment.
WITH states AS MATERIALIZED (${users/states}),
     masked AS (WITH dim_users AS (FROM states) FROM (${privacy/masked_users})),
     purchases AS (
         SELECT event_id, user_id, event_timestamp,
                (SELECT max(effect) FROM states
                 WHERE user_id = purchase.user_id AND coalesce(_commit_timestamp <= event_timestamp, true)) AS effect
         FROM silver_events AS purchase WHERE event_type = 'purchase'
     )
SELECT event_id, user_id, event_timestamp, coalesce(NOT is_deleted, false) AS user_known,
       _commit_version AS user_version, if(is_deleted, NULL, email) AS email,
       if(is_deleted, NULL, credit_card_num) AS credit_card_num
FROM purchases LEFT JOIN masked USING (user_id, effect)
