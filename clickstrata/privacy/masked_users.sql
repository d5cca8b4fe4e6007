-- The user dimension under its four masks.
SELECT * REPLACE (
    left(full_name, 1) || '***' AS full_name,
    CASE WHEN email IS NOT NULL
         THEN coalesce(left(split(email, '@')[1], 2) || '***@' || split(email, '@')[2], '***') END AS email,
    '****-****-****-' || right(credit_card_num, 4) AS credit_card_num,
    CASE WHEN ip_address IS NOT NULL
         THEN coalesce(split(ip_address, '.')[1] || '.XXX.XXX.' || split(ip_address, '.')[4], '***') END AS ip_address
)
FROM dim_users
