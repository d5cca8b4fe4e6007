-- Converted bronze rows with the list of the rules that each fails.
SELECT *, list_filter([
    if(quantity > 0, NULL, 'valid_quantity'), if(unit_price > 0, NULL, 'valid_unit_price'),
    if(user_id IS NULL, 'valid_user_id', NULL), if(event_id IS NULL, 'valid_event_id', NULL),
    if(product_id IS NULL, 'valid_product_id', NULL), if(event_timestamp IS NULL, 'valid_event_timestamp', NULL)
], lambda name: name IS NOT NULL) AS failed
FROM (${bronze/typed_events})
