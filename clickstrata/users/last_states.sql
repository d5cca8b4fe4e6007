-- The state of each user after the whole feed.
FROM (${users/states})
QUALIFY effect = max(effect) OVER (PARTITION BY user_id)
