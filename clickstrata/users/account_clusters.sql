-- The groups of accounts that shared emails and cards connect.
WITH RECURSIVE
    keys AS (
        SELECT user_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM dim_users WHERE contains(email, '@')
        UNION ALL
        SELECT user_id, regexp_replace(credit_card_num, '[^0-9]', '', 'g') AS key FROM dim_users WHERE length(key) = 16
    ),
    reaches(user_id, other) AS (
        SELECT user_id, user_id FROM dim_users
        UNION
        SELECT theirs.user_id, other
        FROM reaches JOIN keys AS own USING (user_id) JOIN keys AS theirs ON theirs.key = own.key
        WHERE other < theirs.user_id
    )
SELECT user_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reaches
GROUP BY user_id
