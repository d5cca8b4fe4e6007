-- The carts whose deadline has passed without a purchase.
SELECT * EXCLUDE (converted)
FROM (${analytics/cart_outcomes})
WHERE NOT converted AND deadline < (SELECT max(event_timestamp) FROM silver_events)
