-- Sizes of the groups of users who look alike, for each combination of masked attributes.
WITH groups AS (
    SELECT concat_ws(',', if(grouping(full_name) = 0, 'full_name', NULL), if(grouping(email) = 0, 'email', NULL),
                     if(grouping(credit_card_num) = 0, 'credit_card_num', NULL),
                     if(grouping(ip_address) = 0, 'ip_address', NULL)) AS column_set,
           count(*) AS size
    FROM (${privacy/masked_users})
    GROUP BY CUBE (full_name, email, credit_card_num, ip_address)
)
SELECT column_set, count(*) AS group_count, count(*) FILTER (size = 1) AS unique_users,
       sum(if(size < 5, size, 0))::BIGINT AS users_below_five, min(size) AS smallest_group, max(size) AS largest_group
FROM groups
WHERE column_set <> ''
GROUP BY column_set
