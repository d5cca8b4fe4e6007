-- How many rows pass and fail each rule.
WITH kept AS (${silver/first_copies}), everything AS (${silver/judged_events})
SELECT rule_name,
       (SELECT count(*) FROM kept WHERE NOT list_contains(failed, rule_name)) AS passed_rows,
       (SELECT count(*) FROM kept WHERE list_contains(failed, rule_name)) AS failed_rows,
       (SELECT count(*) FROM kept WHERE failed = [rule_name]) AS sole_failures,
       (SELECT count(*) FROM everything WHERE list_contains(failed, rule_name)) AS failed_raw_rows
FROM unnest(['valid_quantity', 'valid_unit_price', 'valid_user_id', 'valid_event_id', 'valid_product_id',
             'valid_event_timestamp']) AS rules(rule_name)
